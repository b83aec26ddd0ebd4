"""SQL identifier quoting."""


def quoted(name: str) -> str:
    """Quote a column, table or namespace name, escaping embedded backticks."""
    return "`" + name.replace("`", "``") + "`"
