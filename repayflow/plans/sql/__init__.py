"""Reference SQL (DuckDB dialect) stating what each job returns.

Each file reads the raw tables by name (``loan_dues``, ``collection_contacts``,
``due_uploads``, ``contact_uploads``) and is formulated independently of the
Spark code: ranked joins, ASOF joins, range joins and differences of row
numbers.  The tests run both and compare.
"""

from __future__ import annotations

from importlib import resources


def load(name: str) -> str:
    """The SQL text of ``<name>.sql`` in this folder, with its shared views."""
    folder = resources.files(__name__)
    text = (folder / f"{name}.sql").read_text()
    first, _, rest = text.partition("\n")
    if first.startswith("-- @from_uploads "):
        # Another job's SQL with current dues and contacts taken from uploads.
        views = (folder / "_views.sql").read_text()
        shared = views[: views.index("dseq AS (")]
        uploaded = "\n".join(
            load(line.split()[-1]) if line.startswith("-- @include ") else line
            for line in (folder / "_upload_views.sql").read_text().splitlines()
        )
        return load(first.split()[-1]).replace(shared, uploaded + "\n")
    if first.startswith("-- @part_of "):
        # A selection of columns from another job's result, named ``whole``.
        return f"WITH whole AS ({load(first.split()[-1])})\n{rest}"
    lines = []
    for line in text.splitlines():
        if line.startswith("-- @include "):
            lines.append(load(line.split()[-1]))
        else:
            lines.append(line)
    return "\n".join(lines).replace("-- @views", (folder / "_views.sql").read_text())


def names() -> list[str]:
    folder = resources.files(__name__)
    return sorted(p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql") and not p.name.startswith("_"))
