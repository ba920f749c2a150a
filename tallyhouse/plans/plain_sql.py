"""The queries' results stated in plain DuckDB SQL over the input tables, for cross-checking.

A file may build on others by naming them in a first line such as `-- uses: clean_sales`.
Writing `readout_samples as samples` there offers a file under the name that a later one expects.
The files lie beside the queries in the source tree, and are not installed with the package.
"""

from collections.abc import Iterable
from pathlib import Path

LIBRARY_FOLDER = Path(__file__).resolve().parents[1]

_USES_DIRECTIVE = "-- uses:"


def find_sql_files(folders: Iterable[Path] = (LIBRARY_FOLDER,)) -> dict[str, Path]:
    return {
        path.stem: path for folder in folders for path in sorted(folder.rglob("*.sql"))
    }


def build_statement(name: str, files: dict[str, Path] | None = None) -> str:
    """One self-contained statement, in which the files that it uses are common table expressions."""
    files = files or find_sql_files()
    bodies: dict[str, str] = {}

    def include(use: str) -> None:
        file, _, alias = use.strip().partition(" as ")
        text = files[file].read_text(encoding="utf-8")
        if text.startswith(_USES_DIRECTIVE):
            for used in text.splitlines()[0].removeprefix(_USES_DIRECTIVE).split(","):
                include(used)
        bodies.setdefault(alias or file, text)

    include(name)
    parts = ",\n".join(
        f"{part} AS MATERIALIZED (\n{text})" for part, text in bodies.items()
    )
    return f"WITH {parts}\nSELECT * FROM {name}"
