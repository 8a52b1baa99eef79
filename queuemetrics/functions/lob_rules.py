"""Line-of-business bucket rules for queue dimension versions.

Levels are compared lower-cased and exactly (no trimming), and buckets are
emitted in lower case. A NULL level makes its condition unknown, which skips
the rule, as in SQL's ``CASE``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

HDP = "rx hdp customer service"
ESC = "assist & escalation"
PBM = "rx pbm customer service"
PCS = "rx pharmacy customer service"
HDEL = "rx home delivery pharmacy"


def _lower(name: str) -> Column:
    return F.lower(F.col(name))


def legacy_bucket(level_1: str = "level_1", level_2: str = "level_2") -> Column:
    """Bucket under the older rules (versions effective before the rules switch)."""
    l1, l2 = _lower(level_1), _lower(level_2)
    hdp = (
        F.when(l2 == F.lit("consulting rx"), F.lit("pharmacy consultants"))
        .when(l2 != F.lit("consulting rx"), F.lit("custservc"))
    )
    return (
        F.when(l1 == F.lit(HDP), hdp)
        .when(l1 == F.lit("rx prior authorization"), F.lit("prior authorization"))
        .when(l1 == F.lit("rx pharmacy help desk"), F.lit("pharmacy help desk"))
        .when(l1 == F.lit("rx specialty"), F.lit("specialty"))
    )


def current_bucket(
    level_1: str = "level_1", level_2: str = "level_2", level_3: str = "level_3", level_4: str = "level_4"
) -> Column:
    """Bucket under the current rules: nine ordered rules, the first match wins."""
    l1, l2, l3, l4 = _lower(level_1), _lower(level_2), _lower(level_3), _lower(level_4)
    return (
        # 1. pharmacist consult queues
        F.when(
            l1.isin(HDP, HDEL) & l2.isin("assist & consult", "consulting pharmacist") & (l3 == F.lit("rph")),
            F.lit("pharmacy consultants"),
        )
        # 2-5. assist and escalation queues
        .when((l1 == F.lit(HDP)) & (l2 == F.lit("assist & consult")) & (l3 != F.lit("rph")), F.lit(ESC))
        .when((l1 == F.lit(HDP)) & (l2 == F.lit(ESC)) & l3.isin("assist", "escalation"), F.lit(ESC))
        .when((l1 == F.lit(HDP)) & (l3 == F.lit(ESC)) & l4.isin("assist", "escalation"), F.lit(ESC))
        .when(
            l1.isin(PBM, PCS) & (l2 == F.lit(ESC)) & l3.isin("assist_domestic", "escalation_domestic"),
            F.lit(ESC),
        )
        # 6. home delivery queues of the capital rx unit
        .when((l1 == F.lit(HDEL)) & (l3 == F.lit("capital rx")), F.lit("home delivery pharmacy"))
        # 7. customer service
        .when(
            l1.isin(HDP, PBM, PCS, "rx prior auth member", "rx pbm prior auth member"),
            F.lit("custservc"),
        )
        # 8. help desk, prior authorization and specialty: level 1 without its "rx " prefix
        .when(
            l1.isin("rx pharmacy help desk", "rx prior authorization", "rx specialty"),
            F.replace(l1, F.lit("rx "), F.lit("")),
        )
        # 9. PBM help desk
        .when(l1 == F.lit("rx pbm pharmacy help desk"), F.lit("pharmacy help desk"))
    )
