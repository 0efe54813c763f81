"""Mappings from table name to DataFrame, used to pass layers between jobs."""

from collections.abc import Callable, Iterable, Iterator, Mapping

from pyspark.sql import DataFrame

Tables = Mapping[str, DataFrame]


class MissingTableError(KeyError):
    """Raised when a requested table does not exist."""

    def __str__(self) -> str:
        return f"No such table: {self.args[0]}"


class LazyTables(Tables):
    """Mapping that opens tables on first access, so an unreadable one cannot block the others."""

    def __init__(self, names: Iterable[str], open_table: Callable[[str], DataFrame]):
        self._names = tuple(names)
        self._open_table = open_table
        self._opened: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._names:
            raise MissingTableError(name)
        if name not in self._opened:
            self._opened[name] = self._open_table(name)
        return self._opened[name]

    def __contains__(self, name: object) -> bool:
        return name in self._names

    def __iter__(self) -> Iterator[str]:
        return iter(self._names)

    def __len__(self) -> int:
        return len(self._names)


def with_layer_prefix(layer: str, tables: Tables) -> Tables:
    """Return a lazy mapping of ``tables`` keyed by ``<layer>_<table>``."""
    original_names = {f"{layer}_{name}": name for name in tables}
    return LazyTables(original_names, lambda name: tables[original_names[name]])


def register_temp_view(df: DataFrame, name: str) -> DataFrame:
    """Register ``df`` as the session-scoped temporary view ``name`` and return the view."""
    df.createOrReplaceTempView(name)
    return df.sparkSession.table(name)
