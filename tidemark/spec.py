"""The index definition: every constant that decides what counts and how it is scored.

One frozen ``IndexSpec`` carries the whole definition, so a changed definition (a new
lateness bound, an extra counterpart, new severity weights) is a new value passed to the
same jobs rather than an edit of the code.
"""

from __future__ import annotations

from dataclasses import dataclass, field, replace

# Root event codes counted as hostile: threaten (13) through fight (19).
HOSTILE_ROOT_CODES = ("13", "14", "15", "16", "17", "18", "19")

# Country whose disputes the index follows, and the countries on the other side.
FOCAL_COUNTRY = "CHN"
COUNTERPART_COUNTRIES = ("BRN", "IDN", "JPN", "MYS", "PHL", "TWN", "USA", "VNM")

# Place keywords of the watched sea areas, matched as plain lower-case substrings of
# "place name + space + article URL".
WATCHED_PLACE_KEYWORDS = (
    "ayungin",
    "diaoyu",
    "east china sea",
    "huangyan",
    "luconia",
    "natuna",
    "nine-dash",
    "paracel",
    "pratas",
    "reed bank",
    "sabina shoal",
    "scarborough",
    "second thomas",
    "senkaku",
    "south china sea",
    "spratly",
    "taiwan strait",
    "vanguard bank",
    "west philippine",
    "whitsun",
)

# Severity weight of each hostile root code; any other code, or none, weighs 1.0.
SEVERITY_BY_ROOT_CODE = (
    ("13", 1.0),
    ("14", 1.2),
    ("15", 1.5),
    ("16", 1.8),
    ("17", 2.2),
    ("18", 2.8),
    ("19", 3.5),
)

# Display labels of the hostile root codes, for the per-code breakdown.
ROOT_CODE_LABELS = (
    ("13", "13: Threaten"),
    ("14", "14: Protest/Demand"),
    ("15", "15: Force Posture"),
    ("16", "16: Reduce Relations"),
    ("17", "17: Coerce"),
    ("18", "18: Assault"),
    ("19", "19: Fight"),
)

# Band labels from calmest to most intense, and the quantiles that separate them.
BAND_LABELS = ("Low", "Medium", "High", "Severe")
BAND_QUANTILES = (0.25, 0.75, 0.90)

# The five columns that identify one event; repeated reports share them.
EVENT_KEY = ("sqldate", "a1_country", "a2_country", "event_code", "action_geo")


@dataclass(frozen=True)
class Weights:
    """Weights of the three rebased components in the composite index."""

    severity: float = 0.5
    count: float = 0.3
    goldstein: float = 0.2

    def normalised(self) -> "Weights":
        """Scale the weights to sum to one; all-zero weights stay zero."""
        total = self.severity + self.count + self.goldstein
        if total <= 0:
            return Weights(0.0, 0.0, 0.0)
        return Weights(self.severity / total, self.count / total, self.goldstein / total)


@dataclass(frozen=True)
class IndexSpec:
    """What the index selects, how it weighs events and how it bands months."""

    root_codes: tuple[str, ...] = HOSTILE_ROOT_CODES
    focal: str = FOCAL_COUNTRY
    counterparts: tuple[str, ...] = COUNTERPART_COUNTRIES
    keywords: tuple[str, ...] = WATCHED_PLACE_KEYWORDS
    max_lateness_days: int = 60
    publication_grace_days: int = 3
    base_year: int = 2019
    severity: tuple[tuple[str, float], ...] = SEVERITY_BY_ROOT_CODE
    default_severity: float = 1.0
    rate_scale: float = 100000.0
    weights: Weights = field(default_factory=Weights)
    smoothing_rows: int = 3
    band_quantiles: tuple[float, ...] = BAND_QUANTILES
    band_labels: tuple[str, ...] = BAND_LABELS
    stale_after_days: int = 45
    code_labels: tuple[tuple[str, str], ...] = ROOT_CODE_LABELS
    landing_folder: str = "landing/events/"
    archive_suffix: str = ".export.CSV.zip"

    def with_changes(self, **changes) -> "IndexSpec":
        """A copy of this definition with some parameters changed."""
        return replace(self, **changes)

    @property
    def code_columns(self) -> tuple[str, ...]:
        """Names of the per-code count columns, in code order."""
        return tuple(f"code_{c}" for c in self.root_codes)


DEFAULT_SPEC = IndexSpec()
