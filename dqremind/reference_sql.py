"""Plain SQL statements of what the table-level queries return.

Each ``<query>.sql`` file next to the module that implements the query
states its result in portable SQL over the input tables (registered as
views under their own names). A statement whose first line reads
``-- builds on: a, b`` may use the results of statements ``a`` and ``b``
by name. They serve as an independent cross-check of
the DataFrame implementations on another SQL engine. ``{as_of}`` stands for
the run's clock reading and ``{url_template}`` for the link template of the
messages.
"""

from __future__ import annotations

import pathlib

from dqremind.plans.reminders import DEFAULT_URL_TEMPLATE

_HERE = pathlib.Path(__file__).parent
_FOLDERS = [_HERE / "operators", _HERE / "sources", _HERE / "streaming"]

# Streamed results that, once all input is processed, equal a batch query's result.
SAME_AS_BATCH = {
    "stream_latest_resolution": "latest_resolution",
    "stream_awaiting_response": "awaiting_response",
}


def statements(as_of: str, url_template: str = DEFAULT_URL_TEMPLATE) -> dict[str, str]:
    """Query name -> SQL text with the clock reading and link template filled in."""
    found = {}
    for folder in _FOLDERS:
        for path in sorted(folder.glob("*.sql")):
            text = path.read_text().replace("{as_of}", as_of)
            found[path.stem] = text.replace("{url_template}", url_template.replace("'", "''"))
    for name, text in list(found.items()):
        found[name] = _with_prerequisites(text, found)
    for streamed, batch in SAME_AS_BATCH.items():
        found[streamed] = found[batch]
    return found


def _with_prerequisites(text: str, found: dict[str, str]) -> str:
    """Puts the statements named on a leading ``-- builds on:`` line in front as views."""
    first = text.lstrip().splitlines()[0] if text.strip() else ""
    if not first.startswith("-- builds on:"):
        return text
    names = [n.strip() for n in first.split(":", 1)[1].split(",") if n.strip()]
    views = ",\n".join(f"{n} AS (\n{_with_prerequisites(found[n], found)}\n)" for n in names)
    return f"WITH {views}\nSELECT * FROM (\n{text}\n)"
