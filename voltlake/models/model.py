"""Table definitions and their upstream dependencies."""

from collections.abc import Callable, Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame

from voltlake.catalog import LazyTables, Tables


class Model(NamedTuple):
    """A transformation whose ``definition`` takes the tables named in ``inputs``, in order."""

    definition: Callable[..., DataFrame]
    inputs: tuple[str, ...]

    def build(self, tables: Tables) -> DataFrame:
        """Build the model's DataFrame from the upstream layer's tables."""
        return self.definition(*(tables[name] for name in self.inputs))


def build_lazy_layer(models: Mapping[str, Model], tables: Tables) -> Tables:
    """Return a layer that builds ``models`` from ``tables`` on access instead of storing them."""
    return LazyTables(models, lambda name: models[name].build(tables))
