"""Jobs over a folder of input tables; those that store results take a warehouse folder."""
