"""DataFrame-to-DataFrame building blocks: loads, rules, history, audits, activity."""
