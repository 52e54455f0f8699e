"""An incrementally maintained weekly category mart.

The table stores integer sums and the non-null count behind each. This lets records be added and
subtracted exactly, at a cost that depends only on what changed. Each row records the ``step`` that
last updated it, in the same write as its sums, so applying a step is idempotent.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from harvestlake.folders import prepare_small_join_side, staging_area
from harvestlake.functions.units import METRIC_TONS_PER_POUND, METRIC_TONS_WEEKLY
from harvestlake.operators.labels import (
    Lookups,
    with_labels_and_category,
    exclude_category_totals,
)
from harvestlake.operators.ranges import build_range_filter
from harvestlake.operators.releases import get_distinct_slices
from harvestlake.operators.rollups import MART_MEASURES, convert_pounds_to_metric_tons
from harvestlake.operators.rows import union_all
from harvestlake.schemas import SLICE, WEEK, declare_schema
from harvestlake.storage.export_store import ExportStore
from harvestlake.storage.lake import Lake
from harvestlake.storage.tables import CHANGES, FULL, REMOVED

_GROUP_KEY_SCHEMA = declare_schema(
    category="str", weekendingDate="datetime", unitName="str"
)
_VALUE_COUNTS = {measure: f"{measure}Count" for measure in MART_MEASURES}
_AGGREGATE_COLUMNS = ("rowCount", *MART_MEASURES, *_VALUE_COUNTS.values())
_SCHEMA = declare_schema(
    _GROUP_KEY_SCHEMA, **dict.fromkeys(_AGGREGATE_COLUMNS, "int"), step="int"
)


class WeeklyMart:
    """Weekly mart stored in the lake table ``name``. Call :meth:`rebuild` when a lookup changes."""

    def __init__(
        self, lake: Lake, name: str, lookups: Lookups, categories: DataFrame
    ) -> None:
        self.table = lake.keyed(
            name, _SCHEMA, _GROUP_KEY_SCHEMA.names, cluster_by=["category"]
        )
        self._lookups = lookups
        self._categories = categories

    def read(self, pound_factor: float = METRIC_TONS_PER_POUND) -> DataFrame:
        """Return the rows of the ``category_week`` model."""
        sum_cols = (
            F.when(F.col(count_col) > 0, F.col(m)).alias(m)
            for m, count_col in _VALUE_COUNTS.items()
        )
        aggregates = self.table.read().select(*_GROUP_KEY_SCHEMA.names, *sum_cols)
        return convert_pounds_to_metric_tons(
            aggregates, METRIC_TONS_WEEKLY, pound_factor
        )

    def append(self, records: DataFrame, step: int) -> None:
        """Add records as the given step (starting at 1), skipping steps already applied."""
        if step > self._last_step():
            self._merge(self._tally(_with_sign(records, 1), step), step)

    def rebuild(self, store: ExportStore) -> None:
        """Recompute every group from the full store, using its version numbers as steps."""
        latest_version = max(
            (version.number for version in store.table.versions()), default=0
        )
        self.table.replace(
            self._tally(_with_sign(store.read(latest_version), 1), latest_version)
        )

    def update(self, store: ExportStore) -> None:
        """Apply slice replacements since the last step, skipping compactions, which change no rows.

        Falls back to a rebuild only if the store was fully overwritten or its history was dropped.
        """
        last_step = self._last_step()
        pending_versions = [
            version for version in store.table.versions() if version.number > last_step
        ]
        change_versions = [
            version for version in pending_versions if version.scope == CHANGES
        ]
        if any(v.scope == FULL for v in pending_versions) or not store.table.can_replay(
            last_step
        ):
            self.rebuild(store)
        elif change_versions:
            with staging_area(self.table.spark) as staging:
                replaced_slices = prepare_small_join_side(
                    get_distinct_slices(store.table.written(change_versions)), staging
                )
                records_in_range = store.read(
                    change_versions[0].number - 1, build_range_filter(replaced_slices)
                )
                old_records = records_in_range.join(
                    replaced_slices, list(SLICE), "semi"
                )
                new_records = store.table.entries(change_versions).filter(
                    ~F.col(REMOVED)
                )
                step = change_versions[-1].number
                self._merge(
                    self._tally(
                        union_all(
                            _with_sign(old_records, -1), _with_sign(new_records, 1)
                        ),
                        step,
                    ),
                    step,
                )

    def _last_step(self) -> int:
        live_versions = self.table.live_versions()
        if not live_versions:
            return 0
        return self.table.written(live_versions).agg(F.max("step")).first()[0] or 0

    def _tally(self, signed_records: DataFrame, step: int) -> DataFrame:
        enriched = exclude_category_totals(
            with_labels_and_category(signed_records, self._lookups, self._categories)
        )
        sign = F.col("sign")
        return enriched.groupBy(
            "category", F.col(WEEK).alias("weekendingDate"), "unitName"
        ).agg(
            F.sum(sign).alias("rowCount"),
            *(F.sum(sign * F.col(m)).alias(m) for m in MART_MEASURES),
            *(
                F.sum(F.when(F.isnotnull(m), sign)).alias(count_col)
                for m, count_col in _VALUE_COUNTS.items()
            ),
            F.lit(step).cast("bigint").alias("step"),
        )

    def _merge(self, deltas: DataFrame, step: int) -> None:
        updated_groups = (
            union_all(self.table.read(), deltas)
            .groupBy(*_GROUP_KEY_SCHEMA.names)
            .agg(
                F.max("step").alias("step"),
                *(F.sum(column).alias(column) for column in _AGGREGATE_COLUMNS),
            )
            .filter(F.col("step") == step)
        )
        self.table.upsert(updated_groups.withColumn(REMOVED, F.col("rowCount") == 0))


def _with_sign(records: DataFrame, sign: int) -> DataFrame:
    return records.withColumn("sign", F.lit(sign))
