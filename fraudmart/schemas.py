"""Table schemas and fixed values of the warehouse."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import types as T

# Open end of a type-2 version: a version is current while effective_to equals it.
OPEN_END = dt.datetime(2999, 12, 31, 23, 59, 59)
OPEN_END_SQL = "TIMESTAMP_NTZ'2999-12-31 23:59:59'"

# Report tags of the four fraud rules.
EVENT_PASSPORT = "passport"
EVENT_ACCOUNT = "account"
EVENT_CITY = "city"
EVENT_SUM = "sum"

# Operation results the rules recognise; matching is case-sensitive.
RESULT_SUCCESS = "SUCCESS"
RESULT_REJECT = "REJECT"

# Feed file name prefixes and extensions; the batch date is the DDMMYYYY part.
FEED_TRANSACTIONS = "transactions_"
FEED_BLACKLIST = "passport_blacklist_"
FEED_TERMINALS = "terminals_"
FEED_KINDS = {
    "transactions": (FEED_TRANSACTIONS, ".txt"),
    "blacklist": (FEED_BLACKLIST, ".xlsx"),
    "terminals": (FEED_TERMINALS, ".xlsx"),
}

# Columns of the raw feeds, as named in their headers.
TRANSACTION_FEED_COLUMNS = [
    "transaction_id", "transaction_date", "amount", "card_num",
    "oper_type", "oper_result", "terminal",
]
BLACKLIST_FEED_COLUMNS = ["passport", "date"]
TERMINAL_FEED_COLUMNS = ["terminal_id", "terminal_type", "terminal_city", "terminal_address"]
TERMINAL_TRACKED = ["terminal_type", "terminal_city", "terminal_address"]

CLIENTS = T.StructType([
    T.StructField("client_id", T.StringType()),
    T.StructField("last_name", T.StringType()),
    T.StructField("first_name", T.StringType()),
    T.StructField("patronymic", T.StringType()),
    T.StructField("date_of_birth", T.DateType()),
    T.StructField("passport_num", T.StringType()),
    T.StructField("passport_valid_to", T.DateType()),
    T.StructField("phone", T.StringType()),
    T.StructField("create_dt", T.DateType()),
    T.StructField("update_dt", T.DateType()),
])

ACCOUNTS = T.StructType([
    T.StructField("account_num", T.StringType()),
    T.StructField("valid_to", T.DateType()),
    T.StructField("client", T.StringType()),
    T.StructField("create_dt", T.DateType()),
    T.StructField("update_dt", T.DateType()),
])

CARDS = T.StructType([
    T.StructField("card_num", T.StringType()),
    T.StructField("account_num", T.StringType()),
    T.StructField("create_dt", T.DateType()),
    T.StructField("update_dt", T.DateType()),
])

CARD_OWNERS = T.StructType([
    T.StructField("card_num", T.StringType()),
    T.StructField("account_num", T.StringType()),
    T.StructField("contract_end", T.DateType()),
    T.StructField("client_id", T.StringType()),
    T.StructField("passport_num", T.StringType()),
    T.StructField("passport_valid_to", T.DateType()),
    T.StructField("fio", T.StringType()),
    T.StructField("phone", T.StringType()),
])

TRANSACTIONS = T.StructType([
    T.StructField("trans_id", T.StringType()),
    T.StructField("trans_date", T.TimestampNTZType()),
    T.StructField("amt", T.DecimalType(10, 2)),
    T.StructField("card_num", T.StringType()),
    T.StructField("oper_type", T.StringType()),
    T.StructField("oper_result", T.StringType()),
    T.StructField("terminal", T.StringType()),
    T.StructField("batch_date", T.DateType()),
])

BLACKLIST = T.StructType([
    T.StructField("passport_num", T.StringType()),
    T.StructField("entry_dt", T.DateType()),
    T.StructField("batch_date", T.DateType()),
])

TERMINAL_SNAPSHOT = T.StructType([
    T.StructField("terminal_id", T.StringType()),
    T.StructField("terminal_type", T.StringType()),
    T.StructField("terminal_city", T.StringType()),
    T.StructField("terminal_address", T.StringType()),
])

TERMINAL_HISTORY = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("terminal_id", T.StringType()),
    T.StructField("terminal_type", T.StringType()),
    T.StructField("terminal_city", T.StringType()),
    T.StructField("terminal_address", T.StringType()),
    T.StructField("effective_from", T.TimestampNTZType()),
    T.StructField("effective_to", T.TimestampNTZType()),
    T.StructField("deleted_flg", T.IntegerType()),
])

REPORT = T.StructType([
    T.StructField("event_dt", T.TimestampNTZType()),
    T.StructField("passport", T.StringType()),
    T.StructField("fio", T.StringType()),
    T.StructField("phone", T.StringType()),
    T.StructField("event_type", T.StringType()),
    T.StructField("report_dt", T.TimestampNTZType()),
])

REPORT_COLUMNS = [f.name for f in REPORT.fields]

STORED_REPORT = T.StructType(REPORT.fields + [T.StructField("batch_date", T.DateType())])
