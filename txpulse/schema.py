"""Column names and declared schemas of the transaction tables.

Every business field of the switch arrives as text, so the raw schemas are
all-text apart from the row label.  Reading with a declared schema avoids an
inference scan and keeps leading zeros such as ``0320``.
"""

from pyspark.sql import types as T

ROW_ID = "row_id"
REQUEST_ID = "request_id"
ARRIVED_AT = "arrived_at"

CHANNEL = "channel"
DEVICE = "devicenameid"
CODE = "transactioncode"
TYPE = "transactiontype"
YEAR = "finaltrxyear"
MONTH = "finaltrxmonth"
DAY = "finaltrxday"
PACKED_TIME = "finaltrxhour"
RESPONSE = "responsecode"
VOUCHER = "transactionvouchernumber"

# Business columns shared by the log, the feed and the scoring batch, in table order.
SCORING_COLUMNS = [CHANNEL, DEVICE, CODE, TYPE, YEAR, MONTH, DAY, PACKED_TIME, RESPONSE]
BUSINESS_COLUMNS = SCORING_COLUMNS + [VOUCHER]

# Date and clock parts that the number rule turns into integers, with their types.
NUMERIC_PARTS = [YEAR, MONTH, DAY, PACKED_TIME, RESPONSE]
NUMERIC_TYPES = {YEAR: "int", MONTH: "int", DAY: "int", PACKED_TIME: "bigint", RESPONSE: "int"}

# Category columns that the failure model encodes, in feature order.
CATEGORY_COLUMNS = [CHANNEL, DEVICE, CODE, TYPE]

# Derived columns.
HOUR = "hour"
MINUTE = "minute"
SECOND = "second"
DATETIME = "transaction_datetime"
SECONDS = "transaction_time_seconds"
SUCCESS = "is_successful"
CATEGORY = "transaction_category"
TPM = "transactions_per_minute"
SUCCESS_RATE = "success_rate"
ERROR_RATE = "error_rate"
TARGET = "target"


def _text_fields(names):
    return [T.StructField(n, T.StringType(), True) for n in names]


TRX_LOG_SCHEMA = T.StructType([T.StructField(ROW_ID, T.LongType(), True)] + _text_fields(BUSINESS_COLUMNS))
TRX_FEED_SCHEMA = T.StructType(
    [T.StructField(ROW_ID, T.LongType(), True)]
    + _text_fields(BUSINESS_COLUMNS)
    + [T.StructField(ARRIVED_AT, T.TimestampType(), True)]
)
SCORE_BATCH_SCHEMA = T.StructType([T.StructField(REQUEST_ID, T.LongType(), True)] + _text_fields(SCORING_COLUMNS))

# Columns of the cleaned history, in output order.
CLEAN_COLUMNS = [ROW_ID, CHANNEL, DEVICE, CODE, TYPE, YEAR, MONTH, DAY, PACKED_TIME, RESPONSE,
                 HOUR, MINUTE, SECOND, DATETIME]

# Columns of the per-row trailing metrics, in output order.
METRIC_COLUMNS = [ROW_ID, CHANNEL, DATETIME, SECONDS, SUCCESS, CATEGORY, TPM, SUCCESS_RATE, ERROR_RATE]
