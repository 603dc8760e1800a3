"""Header names of the raw exports: cleaning and mapping to canonical target column names.

These work on column *names* (schema metadata) on the driver, never on rows.
"""

from __future__ import annotations

import re

# A run of characters that are not Unicode letters or digits; underscores belong to the run.
_SEPARATOR_RUN = re.compile(r"[\W_]+")

# Canonical renames per raw export, keyed by cleaned header (matched ignoring case).
# These are the cleaned spellings of the exports' descriptive headers.
CANONICAL_RENAMES: dict[str, dict[str, str]] = {
    "banner_shows": {
        "timestamp": "event_timestamp",
        "placement_сайт_приложение_соцсеть": "placement",
        "is_clicked_0_1": "is_clicked",
    },
    "app_installs": {"source_баннер_органика_другое": "source"},
    "user_actions": {"actions_регистрация_первый_заказ_и_т_д": "actions"},
    "banner_catalog": {
        "creative_type_статика_видео_анимация": "creative_type",
        "message_сообщение_на_баннере": "message",
    },
    "ad_campaigns": {},
    "app_users": {},
}
# Later deliveries share the header of the export they extend.
CANONICAL_RENAMES["banner_shows_next"] = CANONICAL_RENAMES["banner_shows"]
CANONICAL_RENAMES["campaign_changes"] = CANONICAL_RENAMES["ad_campaigns"]


class HeaderCollision(ValueError):
    """Two raw headers of one export clean to the same column name."""


def clean_name(raw: str) -> str:
    """Every run of non-alphanumeric characters becomes one ``_``; outer ``_`` are stripped.
    Case and non-Latin letters are kept; a name that would become empty keeps its raw form."""
    cleaned = _SEPARATOR_RUN.sub("_", raw).strip("_")
    return cleaned or raw


def clean_names(raw_names: list[str]) -> list[str]:
    """Clean every header, failing with both raw names when two clean to the same name."""
    seen: dict[str, str] = {}
    out = []
    for raw in raw_names:
        name = clean_name(raw)
        if name in seen:
            raise HeaderCollision(f"headers {seen[name]!r} and {raw!r} both clean to {name!r}")
        seen[name] = raw
        out.append(name)
    return out


def canonical_name(table: str, cleaned: str) -> str:
    """Canonical target name of a cleaned header of ``table``; unknown names pass through."""
    renames = {k.lower(): v for k, v in CANONICAL_RENAMES.get(table, {}).items()}
    return renames.get(cleaned.lower(), cleaned)


def canonical_names(table: str, raw_names: list[str]) -> list[str]:
    return [canonical_name(table, n) for n in clean_names(raw_names)]
