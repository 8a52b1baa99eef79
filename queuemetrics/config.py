"""Run parameters, cut-over dates and the rule values of the default profile.

Everything here is plain data. Operators take these values as arguments, so a
different call centre can pass its own profile without touching the code.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field

# Cut-over dates of the call-metric definitions.
# The newer offered formula and warm-consult handle times apply to runs that
# start on or after this date; the choice is made once for the whole run.
OFFERED_FORMULA_SWITCH = dt.date(2020, 1, 1)
WARM_CONSULT_SWITCH = dt.date(2020, 1, 1)
# From this call date on, invite-stage abandons count as abandoned calls.
ABANDONED_INVITE_SWITCH = dt.date(2022, 7, 1)
# Dimension versions effective before this date use the older LOB rules.
LOB_RULES_SWITCH = dt.date(2020, 5, 24)

# Label written into every fact row.
METRIC_TYPE = "vq_call_metrics"

# Missing-value spellings and their replacements.
DASH = "-"
UNKNOWN = "unknown"
UNASSIGNED = "unassigned"

# Queue-name patterns, matched ignoring case.
EXCLUDED_NAME_PATTERNS = ("xf", "sharedivr")   # transfer and shared-IVR queues
EXCEPTION_NAME_PATTERN = "xfr"                 # transfer queues that may be exempt
EXCEPTION_LEVEL1_PATTERN = "rx"                # ...when their level_1 mentions rx
ASSIST_NAME_PATTERN = "assist"                 # assist queues never get a LOB

# Contact-constituent codes and their readable names (compared lower-cased).
CONSTITUENT_CODES = {
    "ph": "pharmacy",
    "pharmacist": "pharmacy",
    "mm": "member",
    "pb": "platinum broker",
    "pv": "provider",
    "en": "enrollee",
    "ms": "manager/supervisor",
    "ba": "administrator",
    "na": "unknown/other",
    "ep": "employee",
    "rp": "representative",
    "nm": "notamember",
    "fc": "facility/ancillary",
    "hs": "hospital",
    "rx": "pharmacy",
}
# Sub-function alias (compared lower-cased).
SUBFUNCTION_ALIASES = {"benefitseligibility": "benefitsandeligibility"}

# Function tokens looked for in queue names, in priority order
# (priorauthmember must be tried before priorauth).
QUEUE_NAME_FUNCTION_TOKENS = (
    "pharmhelpdesk",
    "consultpharm",
    "custsrvc",
    "priorauthmember",
    "priorauth",
    "homedelivery",
    "specialty",
)
# Characters dropped from the end of a queue name before the token search.
QUEUE_NAME_SUFFIX_LENGTH = 4

# Characters removed from client names by the scrub: LF, CR, tab, no-break space.
CLIENT_NAME_JUNK_CHARS = "\n\r\t\u00a0"

# Bucket that takes its reported LOB from the call's sector, and the
# call-centre segment label it maps to (the two spellings differ on purpose).
SECTOR_BUCKET = "custservc"
SECTOR_SEGMENT = "custsrvc"

# Level-1 values accepted by the older LOB rules.
LEGACY_LEVEL1 = (
    "rx hdp customer service",
    "rx prior authorization",
    "rx pharmacy help desk",
    "rx specialty",
)
# Level-1 values accepted by the current LOB rules.
CURRENT_LEVEL1 = (
    "rx prior authorization",
    "rx pbm pharmacy help desk",
    "rx pharmacy help desk",
    "rx specialty",
    "rx hdp customer service",
    "rx pbm customer service",
    "rx pharmacy customer service",
    "rx home delivery pharmacy",
    "rx prior auth member",
    "rx pbm prior auth member",
)


@dataclass(frozen=True)
class RunWindow:
    """One refresh request: an inclusive day window and the client flag.

    The offered formula and warm-consult handling follow ``start`` for the
    whole run, exactly as a scheduled refresh would apply them.
    """

    start: dt.date
    end: dt.date
    use_original_client: bool = True
    offered_switch: dt.date = field(default=OFFERED_FORMULA_SWITCH)
    warm_switch: dt.date = field(default=WARM_CONSULT_SWITCH)

    def __post_init__(self) -> None:
        if self.start is None or self.end is None:
            raise ValueError("a refresh window needs both a start and an end day")
        if self.start > self.end:
            raise ValueError(f"refresh window starts after it ends: {self.start} > {self.end}")

    @property
    def new_offered(self) -> bool:
        return self.start >= self.offered_switch

    @property
    def include_warm(self) -> bool:
        return self.start >= self.warm_switch


def as_date(value) -> dt.date:
    """Accept a ``date`` or an ISO ``YYYY-MM-DD`` string."""
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))
