"""A merge-on-read table of offer versions, where upsert cost scales with the size of the batch.

Updates affect ids across the whole table, so applying them directly would require a full rewrite
per batch. Instead, each batch is written as a separate layer, and reads take the latest version of
each id. Layers of similar size are merged like carries in a binary counter (size-tiered compaction),
so both the number of layers and the number of rewrites per row are logarithmic.
"""

from dataclasses import dataclass, replace
from functools import reduce
from typing import Any

from pyspark.sql import DataFrame

from fareband.operators.lookups import filter_by_keys
from fareband.operators.sizing import repartition_by_row_limit, measure
from fareband.operators.versions import newest_versions
from fareband.sources.outputs import OutputDir, Version


@dataclass(frozen=True)
class LayeredTable:
    """Snapshot of the output ``name`` at version ``top``. Each version is one layer and lists the layers below it."""

    out: OutputDir
    name: str
    top: Version | None

    @classmethod
    def latest(cls, output_dir: OutputDir, name: str) -> "LayeredTable":
        return cls(output_dir, name, output_dir.latest(name))

    def with_layer(self, df: DataFrame, weight: int, **metadata: Any) -> "LayeredTable":
        """Upsert a batch with unique ids as a new layer. ``weight`` is its size, in the same unit for every batch."""
        layers = self._versions()
        compacted_dfs = []
        compacted_weight = 0
        while (
            layers
            and layers[-1].notes["weight"].bit_length()
            <= (weight + compacted_weight).bit_length()
        ):
            compacted_weight += layers[-1].notes["weight"]
            compacted_dfs.append(self.out.read_version(layers.pop()))
        weight += compacted_weight
        if compacted_dfs:
            existing_df = reduce(DataFrame.unionByName, compacted_dfs)
            estimated_rows = (
                max(existing_df.count(), 1) * weight // max(compacted_weight, 1)
            )
            df = newest_versions(
                repartition_by_row_limit(
                    df.unionByName(existing_df), estimated_rows, "id"
                )
            )
        self.out.write(
            self.name,
            df,
            builds_on=[layer.name for layer in layers],
            weight=weight,
            **metadata
        )
        return replace(self, top=self.out.require(self.name))

    def layers(self) -> list[DataFrame]:
        """Return the layers, oldest and largest first."""
        return [self.out.read_version(layer) for layer in self._versions()]

    def current(self) -> DataFrame:
        """Return the latest version of each id. For small change sets, unchanged base rows skip deduplication."""
        base_df, *delta_dfs = self.layers()
        if not delta_dfs:
            return base_df
        changes_df = reduce(DataFrame.unionByName, delta_dfs)
        changed_ids = measure(changes_df.select("id"))
        if not changed_ids.is_small:
            versions_df = base_df.unionByName(changes_df)
            return newest_versions(
                repartition_by_row_limit(versions_df, versions_df.count(), "id")
            )
        affected_df = filter_by_keys(base_df, changed_ids, "left_semi").unionByName(
            changes_df
        )
        return filter_by_keys(base_df, changed_ids, "left_anti").unionByName(
            newest_versions(affected_df)
        )

    def _versions(self) -> list[Version]:
        if self.top is None:
            return []
        return [
            *(
                self.out.version(self.name, layer_name)
                for layer_name in self.top.notes["builds_on"]
            ),
            self.top,
        ]
