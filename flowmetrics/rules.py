"""Business rules of the delivery-metrics jobs.

Every rule is a parameter with a default. Jobs receive one frozen ``Rules``
value and turn its lists and maps into Spark literals, so rules never reach
executors as Python objects.
"""

from __future__ import annotations

from dataclasses import dataclass, replace
from datetime import datetime, timezone

# Reporting instant the published marts are computed for: the time the current
# tracker extract was taken. Pass a new value for each run.
EXTRACT_AS_OF = datetime(2026, 1, 5, 6, 0, 0, tzinfo=timezone.utc)

# Components of the core team, exact names.
CORE_COMPONENTS = (
    "КС", "Маркетинг", "Финансы", "Стратегия", "Core", "HR",
    "БЮ Коммерческая", "Модерация", "МСФО", "Топ-менеджмент и СД", "math",
    "Исследователи",
)

# Components of the sales team, exact names.
SALES_COMPONENTS = (
    "B2B Marketing", "Вторичка", "SMB", "Newbuilding", "Продажи", "Countryside",
)

# Tracked statuses and the column each one's days go to.
TRACKED_STATUSES = (
    ("To Do", "to_do_days"),
    ("In Progress", "in_progress_days"),
    ("In Review", "in_review_days"),
    ("Reporter Review", "reporter_review_days"),
)

# T-shirt size labels and their story points, smallest first; exact spellings.
SIZE_POINTS = (
    (("XS", "xs"), 1),
    (("S", "s"), 2),
    (("M", "m"), 3),
    (("L", "l"), 5),
    (("XL", "xl"), 8),
)

# Issues whose type is reported as 'Fail'.
FAIL_KEYS = (
    "BC-4286", "BC-4294", "BC-4278", "BC-4265", "BC-4259", "BC-4251", "BC-4170", "BC-4150",
    "BC-4134", "BC-4035", "BC-4034", "BC-4028", "BC-4026", "BC-4014", "BC-4001", "BC-3994",
    "BC-3988", "BC-3980", "BC-3976", "BC-3951", "BC-3939", "BC-3938", "BC-3937", "BC-3921",
    "BC-3920", "BC-3915", "BC-3907", "BC-3795",
)

# Workload categories of the sales mix: (issue_type, load_type, weight).
# Types not listed fall into the '' category with weight 1.
LOAD_TYPES = (
    ("Ad-hoc", "Ad-hoc и выгрузки", 0.91),
    ("Ad-hoc", "Бизнесовая операционка", 0.09),
    ("Задача", "Проекты развития", 1.0),
    ("Доработка отчета", "Проекты развития", 1.0),
    ("Новый отчет", "Проекты развития", 1.0),
    ("Ошибка", "Техническая операционка", 1.0),
    ("Fail", "Техническая операционка", 1.0),
)

# Every status value the tracker workflow defines, exact spelling.
KNOWN_STATUSES = (
    "Backlog", "To Do", "In Progress", "In Review", "Reporter Review",
    "Blocked", "Done", "Canceled",
)


@dataclass(frozen=True)
class Rules:
    """Parameters shared by all jobs; defaults are the production rules."""

    project: str = "BC"
    as_of: datetime = EXTRACT_AS_OF
    excluded_statuses: tuple[str, ...] = ("Canceled",)
    excluded_types: tuple[str, ...] = ("Epic", "История")
    epic_type: str = "Epic"
    teams: tuple[tuple[str, tuple[str, ...]], ...] = (
        ("core", CORE_COMPONENTS),
        ("sales", SALES_COMPONENTS),
    )
    tracked_statuses: tuple[tuple[str, str], ...] = TRACKED_STATUSES
    size_points: tuple[tuple[tuple[str, ...], int], ...] = SIZE_POINTS
    backlog_status: str = "Backlog"
    done_status: str = "Done"
    lookback_days: int = 180
    fail_type: str = "Fail"
    fail_keys: tuple[str, ...] = FAIL_KEYS
    workload_team: str = "sales"
    load_types: tuple[tuple[str, str, float], ...] = LOAD_TYPES
    default_load_type: str = ""
    sprint: str = "Core.S10"
    known_statuses: tuple[str, ...] = KNOWN_STATUSES
    automation_user: str = "svc-automation"
    review_statuses: tuple[str, ...] = ("In Review", "Reporter Review")
    active_statuses: tuple[str, ...] = ("In Progress", "In Review")
    review_limit_days: float = 5.0

    def with_(self, **changes) -> "Rules":
        """A copy with some rules changed."""
        return replace(self, **changes)

    @property
    def team_of_component(self) -> dict[str, str]:
        return {name: team for team, names in self.teams for name in names}

    @classmethod
    def from_mapping(cls, values: dict, base: "Rules | None" = None) -> "Rules":
        """Rules with the given fields replaced, e.g. from a JSON file.

        Lists become tuples; ``teams`` may be given as {team: [components]},
        ``tracked_statuses`` as {status: column}, ``size_points`` as
        {points: [labels]}; ``as_of`` as an ISO 8601 string with a zone.
        """
        changes = {}
        for name, value in values.items():
            if name not in cls.__dataclass_fields__:
                raise ValueError(f"unknown rule {name!r}")
            if name == "as_of" and isinstance(value, str):
                value = datetime.fromisoformat(value)
                if value.tzinfo is None:
                    raise ValueError("as_of must carry a time zone")
            elif name == "teams" and isinstance(value, dict):
                value = tuple((team, tuple(names)) for team, names in value.items())
            elif name == "tracked_statuses" and isinstance(value, dict):
                value = tuple(value.items())
            elif name == "size_points" and isinstance(value, dict):
                value = tuple((tuple(labels), int(points)) for points, labels in value.items())
            elif name == "load_types":
                value = tuple((t, load, float(w)) for t, load, w in value)
            elif isinstance(value, list):
                value = tuple(value)
            changes[name] = value
        return replace(base or cls(), **changes)


DEFAULT_RULES = Rules()
