"""DataFrame -> DataFrame operators over the fare warehouse and raw inputs."""

from importlib import resources


def reference_sql(name: str) -> str:
    """DuckDB SQL that states what query ``name`` returns, over tables registered by name.

    Used by the test suite to check the Spark operators on small tables.
    """
    return resources.files(__package__).joinpath("sql", f"{name}.sql").read_text()


def reference_sql_names() -> list[str]:
    folder = resources.files(__package__).joinpath("sql")
    return sorted(p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql"))
