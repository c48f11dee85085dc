"""Load the reference SQL statements that specify the queries."""

from pathlib import Path

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/*.sql")}
_USES_DIRECTIVE = "-- uses:"


def statement_names() -> list[str]:
    """Return the sorted names of all SQL statements."""
    return sorted(_SQL_FILES)


def load_statement(name: str) -> str:
    """Load a statement with its dependencies. Running it requires the source tables to be registered as views."""
    return with_dependencies(_SQL_FILES[name].read_text(encoding="utf-8"))


def with_dependencies(sql: str) -> str:
    """Recursively resolve the dependencies listed in a ``-- uses:`` comment and prepend them to ``sql`` as CTEs."""
    ctes: dict[str, str] = {}

    def collect_dependencies(statement: str) -> None:
        for name in (
            statement.partition(_USES_DIRECTIVE)[2]
            .partition("\n")[0]
            .replace(",", " ")
            .split()
        ):
            if name not in ctes:
                dependency_sql = _SQL_FILES[name].read_text(encoding="utf-8")
                collect_dependencies(dependency_sql)
                ctes[name] = dependency_sql

    collect_dependencies(sql)
    if not ctes:
        return sql
    definitions = ",\n".join(
        f"{name} AS (\n{statement})" for name, statement in ctes.items()
    )
    return f"WITH {definitions}\nSELECT * FROM (\n{sql})"
