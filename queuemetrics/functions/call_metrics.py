"""Call metrics derived from daily rollup columns.

Additions propagate NULL, as the metric definitions require: nothing here
coalesces a measure. Regime flags may be Python booleans (the usual case: one
run, one regime, chosen while the plan is built) or boolean Columns (when one
plan evaluates several runs side by side).
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass
from typing import Union

from pyspark.sql import Column
from pyspark.sql import functions as F

from .. import config as C

Flag = Union[bool, Column]


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _choose(flag: Flag, if_true: Column, if_false: Column) -> Column:
    if isinstance(flag, bool):
        return if_true if flag else if_false
    return F.when(flag, if_true).otherwise(if_false)


def null_long() -> Column:
    return F.lit(None).cast("long")


def modified_abandoned(abandoned, invite, row_date="row_date", switch: dt.date = C.ABANDONED_INVITE_SWITCH) -> Column:
    """Abandoned calls, counting invite-stage abandons from ``switch`` on."""
    abandoned, invite, row_date = _col(abandoned), _col(invite), _col(row_date)
    return F.when(row_date >= F.lit(switch), abandoned + invite).otherwise(abandoned)


@dataclass(frozen=True)
class Regime:
    """Which metric formulas a run uses."""

    new_offered: Flag
    include_warm: Flag
    abandoned_switch: dt.date = C.ABANDONED_INVITE_SWITCH

    @classmethod
    def for_window(cls, window: C.RunWindow) -> "Regime":
        return cls(new_offered=window.new_offered, include_warm=window.include_warm)

    @classmethod
    def for_run_start(cls, start) -> "Regime":
        """Regime as a Column expression of each row's run start (a date Column)."""
        start = _col(start)
        return cls(
            new_offered=start >= F.lit(C.OFFERED_FORMULA_SWITCH),
            include_warm=start >= F.lit(C.WARM_CONSULT_SWITCH),
        )

    def abn(self, abandoned, invite) -> Column:
        return modified_abandoned(abandoned, invite, "row_date", self.abandoned_switch)

    def offered(self) -> Column:
        new = F.col("accepted") + self.abn("abandoned", "abandoned_invite")
        old = F.col("entered") - F.col("abandoned_short")
        return _choose(self.new_offered, new, old)

    def offered_with_consult(self) -> Column:
        new = (
            F.col("accepted")
            + self.abn("abandoned", "abandoned_invite")
            + F.col("consult_accepted")
            + self.abn("consult_abandoned", "consult_abandoned_invite")
        )
        old = (F.col("entered") + F.col("consult_entered")) - (
            F.col("abandoned_short") + F.col("consult_abandoned_short")
        )
        return _choose(self.new_offered, new, old)

    def _with_warm(self, base: str, warm: str) -> Column:
        return _choose(self.include_warm, F.col(base) + F.col(warm), F.col(base))

    def talktime(self) -> Column:
        return self._with_warm("engage_time", "consult_rcv_warm_engage_time")

    def acwtime(self) -> Column:
        return self._with_warm("wrap_time", "consult_rcv_warm_wrap_time")

    def holdtime(self) -> Column:
        return self._with_warm("hold_time", "consult_rcv_warm_hold_time")

    def call_volume(self) -> dict[str, Column]:
        """offered, offered_withconsult, handled, abandoned, abncalls, abandoned_wait_ring, offered_abr_denominator."""
        offered = self.offered()
        abandoned = self.abn("abandoned", "abandoned_invite")
        return {
            "offered": offered,
            "offered_withconsult": self.offered_with_consult(),
            "handled": F.col("accepted"),
            "abandoned": abandoned,
            "abncalls": abandoned,
            "abandoned_wait_ring": F.col("abandoned_invite"),
            "offered_abr_denominator": offered,
        }

    def handle_times(self) -> dict[str, Column]:
        """Talk, after-call and hold times plus the average-handle-time parts."""
        return {
            "talktime": self.talktime(),
            "acwtime": self.acwtime(),
            "holdtime": self.holdtime(),
            "aht_numerator": aht_numerator(),
            "aht_denominator": F.col("accepted"),
            "hold_calls": F.col("hold"),
            "transferred": F.col("transfer_init_agent"),
            "transferred_calc": F.col("transferred_calc"),
        }


def aht_numerator() -> Column:
    """All six handle times, warm consults included whatever the regime."""
    return (
        F.col("engage_time")
        + F.col("hold_time")
        + F.col("wrap_time")
        + F.col("consult_rcv_warm_engage_time")
        + F.col("consult_rcv_warm_wrap_time")
        + F.col("consult_rcv_warm_hold_time")
    )


def answer_buckets() -> dict[str, Column]:
    """Cumulative answered-within counts from histogram bins, plus speed measures."""
    within_10 = F.col("ans_0_to_10")
    within_20 = within_10 + F.col("ans_11_to_20")
    within_30 = within_20 + F.col("ans_21_to_30")
    within_60 = within_30 + F.col("ans_31_to_45") + F.col("ans_46_to_60")
    within_90 = within_60 + F.col("ans_61_to_90")
    return {
        "answerspeed": F.col("accepted_time"),
        "ans_within_10sec": within_10,
        "ans_within_15sec": null_long(),
        "ans_within_20sec": within_20,
        "ans_within_25sec": null_long(),
        "ans_within_30sec": within_30,
        "ans_within_35sec": null_long(),
        "ans_within_40sec": null_long(),
        "ans_within_45sec": null_long(),
        "ans_within_50sec": null_long(),
        "ans_within_55sec": null_long(),
        "ans_within_60sec": within_60,
        "ans_within_90sec": within_90,
        "acceptable": F.col("accepted_thr"),
        "ans_after_3mins": F.col("ans_181_to_360") + F.col("ans_360_and_above"),
        "ans_before_300sec": F.col("ans_300"),
        "maxocwtime": F.col("max_accepted_time"),
    }


def abandon_measures() -> dict[str, Column]:
    """Abandoned-time and abandoned-after-threshold measures."""
    return {
        "abntime": F.col("abandoned_time"),
        "slvlabns": F.col("abn_svl"),
        "abnafter10sec": F.col("abn_10"),
        "abn_after_5sec": F.col("abn_above_5"),
        "max_abandoned_time": F.col("max_abandoned_time"),
        "abandoned_invite_time": F.col("abandoned_invite_time"),
        "abnafter20sec": null_long(),
        "abnafter30sec": null_long(),
        "maxinqueue": null_long(),
    }
