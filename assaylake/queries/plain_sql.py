"""Load the reference SQL that defines each query's expected result."""

from importlib.resources import files


def load_reference_sql(area: str, name: str) -> str:
    """Load the DuckDB SQL stored alongside a query, ready to run against the input tables."""
    return prepend_shared_ctes(
        (files(__package__) / area / f"{name}.sql").read_text(encoding="utf-8")
    )


def prepend_shared_ctes(statement: str) -> str:
    """Prefix a statement with the CTEs shared by all reference queries, such as ``valid`` and ``gold``."""
    shared_ctes = (files(__package__) / "shared_definitions.sql").read_text(
        encoding="utf-8"
    )
    return f"{shared_ctes}\nSELECT * FROM (\n{statement})"
