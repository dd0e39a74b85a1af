"""Flow schema, column families and table readers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# The 49 flow columns in capture-file order, with their declared types.
FLOW_FIELDS: list[tuple[str, str]] = [
    ("srcip", "string"), ("sport", "int"), ("dstip", "string"), ("dsport", "int"),
    ("proto", "string"), ("state", "string"), ("dur", "float"), ("sbytes", "int"),
    ("dbytes", "int"), ("sttl", "int"), ("dttl", "int"), ("sloss", "int"),
    ("dloss", "int"), ("service", "string"), ("sload", "float"), ("dload", "float"),
    ("spkts", "int"), ("dpkts", "int"), ("swin", "int"), ("dwin", "int"),
    ("stcpb", "bigint"), ("dtcpb", "bigint"), ("smeansz", "int"), ("dmeansz", "int"),
    ("trans_depth", "int"), ("res_bdy_len", "int"), ("sjit", "float"), ("djit", "float"),
    ("stime", "bigint"), ("ltime", "bigint"), ("sintpkt", "float"), ("dintpkt", "float"),
    ("tcprtt", "float"), ("synack", "float"), ("ackdat", "float"),
    ("is_sm_ips_ports", "int"), ("ct_state_ttl", "int"), ("ct_flw_http_mthd", "int"),
    ("is_ftp_login", "int"), ("ct_ftp_cmd", "int"), ("ct_srv_src", "int"),
    ("ct_srv_dst", "int"), ("ct_dst_ltm", "int"), ("ct_src_ltm", "int"),
    ("ct_src_dport_ltm", "int"), ("ct_dst_sport_ltm", "int"), ("ct_dst_src_ltm", "int"),
    ("attack_cat", "string"), ("label", "int"),
]
FLOW_COLUMNS: list[str] = [name for name, _ in FLOW_FIELDS]

_TYPES = {
    "string": T.StringType(), "int": T.IntegerType(),
    "bigint": T.LongType(), "float": T.FloatType(),
}


def flow_schema(with_id: str | None = None) -> T.StructType:
    """StructType of the 49 flow columns, optionally led by a bigint id."""
    fields = [T.StructField(with_id, T.LongType())] if with_id else []
    fields += [T.StructField(n, _TYPES[t]) for n, t in FLOW_FIELDS]
    return T.StructType(fields)


# Column families of the feature tables.
CATEGORICAL_COLUMNS = ["srcip", "dstip", "proto", "state", "service", "stime", "ltime", "attack_cat"]
CONTINUOUS_COLUMNS = ["dur", "sload", "dload", "sjit", "djit", "sintpkt", "dintpkt",
                      "tcprtt", "synack", "ackdat"]
DISCRETE_COLUMNS = [n for n, t in FLOW_FIELDS
                    if t in ("int", "bigint") and n not in ("stime", "ltime", "label")] + ["label"]
# Categorical columns screened against the attack category.
SCREENED_CATEGORICALS = ["srcip", "dstip", "proto", "state", "service"]

# The fifteen modelling predictors, in vector order.
MODEL_PREDICTORS = ["state_index", "dtrate", "service_index", "sload", "dload", "sintpkt",
                    "dintpkt", "ct_state_ttl", "ct_srv_dst", "ct_dst_ltm", "ct_src_ltm",
                    "ct_srv_src", "ct_src_dport_ltm", "ct_dst_sport_ltm", "ct_dst_src_ltm"]
# Columns the modelling path reads from the flow table.
MODELLING_COLUMNS = ["state", "service", "sload", "dload", "sintpkt", "dintpkt", "ct_state_ttl",
                     "ct_srv_dst", "ct_dst_ltm", "ct_src_ltm", "ct_srv_src", "ct_src_dport_ltm",
                     "ct_dst_sport_ltm", "ct_dst_src_ltm", "sbytes", "dbytes", "sttl", "dttl",
                     "attack_cat", "label"]


def table_path(root: str, name: str) -> str:
    """Path of table ``name`` under ``root``."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str, cols: list[str] | None = None) -> DataFrame:
    """Scan ``<root>/<name>.parquet``; selecting ``cols`` prunes the scan."""
    df = spark.read.parquet(table_path(root, name))
    return df.select(*cols) if cols else df


def read_flows(spark: SparkSession, root: str, cols: list[str] | None = None) -> DataFrame:
    """Scan the flow table, optionally only some columns."""
    return read_table(spark, root, "netflows", cols)
