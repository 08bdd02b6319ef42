"""Declared schemas of the dispatch sources, the staged results and the board.

Stamps (``ad_ts``, ``udts``, ``xdts``, ``cdts``, ``status_ts``) are strings; see
:mod:`callboard.functions.stamps`.
"""

from __future__ import annotations

from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType


def _schema(spec: str) -> StructType:
    kinds = {"bigint": LongType(), "string": StringType(), "int": IntegerType()}
    fields = []
    for item in spec.split(","):
        name, kind = item.split()
        fields.append(StructField(name, kinds[kind], True))
    return StructType(fields)


AGENCY_EVENT = _schema(
    "eid bigint, ag_id string, tycod string, sub_tycod string, ad_ts string,"
    " udts string, xdts string, num_1 string, esz int"
)
COMMON_EVENT = _schema(
    "eid bigint, estnum string, edirpre string, efeanme string, efeatyp string,"
    " xstreet1 string, xstreet2 string"
)
EVCOM = _schema("eid bigint, cdts string, lin_grp int, lin_ord int, comm_key int, comm string")
UN_HI = _schema(
    "eid bigint, num_1 string, ag_id string, unid string, unit_status string, status_ts string"
)

STAGED_CALLS = _schema(
    "eid bigint, ag_id string, tycod string, sub_tycod string, ad_ts string, udts string,"
    " xdts string, num_1 string, estnum string, edirpre string, efeanme string,"
    " efeatyp string, xstreet1 string, xstreet2 string, esz int"
)
STAGED_COMMENTS = _schema("eid bigint, num_1 string, ad_ts string, comments string")
STAGED_COUNTS = _schema("eid bigint, num_1 string, ag_id string, ad_ts string, unit_count bigint")

BOARD = StructType(
    STAGED_CALLS.fields
    + [StructField("comments", StringType(), True), StructField("unit_count", LongType(), True)]
)

#: Column names of a staged call, in board order.
CALL_COLUMNS = tuple(STAGED_CALLS.fieldNames())
#: Column names of a board row.
BOARD_COLUMNS = tuple(BOARD.fieldNames())
#: The call columns a matching staged call overwrites (all but the key).
CALL_ATTRIBUTES = tuple(c for c in CALL_COLUMNS if c not in ("eid", "num_1", "ad_ts"))

SOURCE_SCHEMAS = {
    "agency_event": AGENCY_EVENT,
    "common_event": COMMON_EVENT,
    "evcom": EVCOM,
    "un_hi": UN_HI,
}
TRIGGERS = _schema("trigger_id bigint, subscriber_id bigint, address string, tycod string, sub_tycod string, min_units bigint")

TABLE_SCHEMAS = {**SOURCE_SCHEMAS, "hot_board": BOARD, "triggers": TRIGGERS}

#: Each source's own time: the stamp that says when its row came to exist.
OWN_STAMP = {"agency_event": "ad_ts", "evcom": "cdts", "un_hi": "status_ts"}
#: Every stamp column per table.
STAMP_COLUMNS = ("ad_ts", "udts", "xdts", "cdts", "status_ts")
