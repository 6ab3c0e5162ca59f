"""Process every complete day of a folder of bank files and extend the fraud report.

    spark-submit run_fraud_report.py --extracts DIR --files DIR --warehouse DIR

Run it again whenever files have arrived: days already in the warehouse are
not processed twice.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from fraudmart.plans.daily import replay
from fraudmart.plans.warehouse import Warehouse
from fraudmart.sources.feed_folder import FeedFolder


def main(arguments: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("--extracts", required=True, help="folder of the client, account and card extracts (Parquet)")
    parser.add_argument("--files", required=True, help="folder of the daily text files and workbooks")
    parser.add_argument("--warehouse", required=True, help="folder of the warehouse; created by the first run")
    args = parser.parse_args(arguments)
    spark = (SparkSession.builder.appName("fraud report")
             .config("spark.sql.session.timeZone", "UTC").getOrCreate())
    result = replay(FeedFolder(spark, args.extracts, files=args.files), Warehouse(spark, args.warehouse))
    print("processed:", ", ".join(map(str, result.processed)) or "no new complete day")
    if result.pending:
        print(f"waiting for {', '.join(result.missing)} of {result.pending}")


if __name__ == "__main__":
    main()
