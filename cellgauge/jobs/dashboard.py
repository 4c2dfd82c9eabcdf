"""Build the dashboard's overview, preview, chart and statistics tables for a lake prefix."""

import logging
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import AtomicType, NumericType

from cellgauge.functions.columns import column
from cellgauge.operators import profile
from cellgauge.operators.batch_kpis import PANEL_INPUTS, kpi_panels, panel_contributions
from cellgauge.operators.charts import bar_totals, box_statistics
from cellgauge.operators.cleaning import union_by_name
from cellgauge.operators.quantiles import QUARTILES
from cellgauge.sources.bucket import LakeFileInventory, open_bucket
from cellgauge.sources.tables import write_and_reload_all
from cellgauge.workspace import cached

METRICS_SCHEMA = "panel string, subject string, metric string, figure double"

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Dashboard:
    """Persisted tables for the dashboard panels. The first column of ``bar`` and ``box`` is x.

    ``kpis`` requires files with the streaming job's totals. ``counts`` is set if y is non-numeric.
    """

    overview: DataFrame
    preview: DataFrame
    statistics: DataFrame
    bar: DataFrame
    box: DataFrame
    skipped_files: DataFrame
    kpis: DataFrame | None = None
    counts: DataFrame | None = None

    def figures(self) -> DataFrame:
        """Return the panels' key metrics as one long-format DataFrame for a front end to render."""
        quartiles = {name: name for name in QUARTILES}
        overview_df = self.overview.select(lit("all"), "*")
        panels = [
            _unpivot_metrics(
                "overview",
                overview_df,
                {"row_count": "rows", "column_count": "columns"},
            ),
            _unpivot_metrics(
                "bar", self.bar.filter(col("y_total").isNotNull()), {"y_total": "sum"}
            ),
            _unpivot_metrics("box", self.box, quartiles),
        ]
        if "mean_value" in self.statistics.columns:
            metrics = {
                "value_count": "count",
                "mean_value": "mean",
                "stddev_value": "std",
            }
            metrics |= {"min_value": "min", **quartiles, "max_value": "max"}
            panels.append(_unpivot_metrics("statistics", self.statistics, metrics))
        return union_by_name(panels)


def refresh_dashboard(
    spark: SparkSession, lake_path: str, prefix: str, x: str, y: str, output_path: str
) -> Dashboard | None:
    """Summarize the readable files under a prefix into tables at a new ``output_path``.

    ``lake_path`` is a directory, a table of files or a single Parquet file. Logs a warning and
    returns None if there is no data. Charts are empty if ``x`` or ``y`` is missing from every file.
    A non-numeric ``y`` is charted as row counts per x and y instead of sums and quartiles.
    """
    inventory = LakeFileInventory(open_bucket(spark, lake_path), prefix)
    with cached(inventory.rows()) as keyed_df:
        lake_df = keyed_df.drop("object_key")
        if not lake_df.columns:
            log.warning("no data under %r in %s", prefix, lake_path)
            return None
        missing_columns = [name for name in (x, y) if name not in lake_df.columns]
        if missing_columns:
            log.warning(
                "no file under %r has the column %s",
                prefix,
                " or ".join(missing_columns),
            )
        chart_df = lake_df.withColumns(
            dict.fromkeys(missing_columns, lit(None).cast("double"))
        )
        tables = {}
        if not isinstance(chart_df.schema[y].dataType, NumericType):
            log.warning(
                "%s is not a number, so its values are counted instead of summed", y
            )
            tables["counts"] = chart_df.groupBy(
                column(x).alias("x"), column(y).alias("y")
            ).count()
            chart_df = chart_df.limit(0).withColumn(y, lit(None).cast("double"))
        if set(PANEL_INPUTS) <= set(lake_df.columns):
            tables["kpis"] = kpi_panels(panel_contributions(lake_df))
        atomic_columns = [
            field.name
            for field in keyed_df.schema
            if isinstance(field.dataType, AtomicType)
        ]
        tables |= {
            "overview": profile.overview(lake_df),
            "preview": profile.preview(keyed_df, atomic_columns),
            "statistics": profile.column_statistics(lake_df),
            "bar": bar_totals(chart_df, x, y),
            "box": box_statistics(chart_df, x, y),
            "skipped_files": inventory.unreadable,
        }
        return Dashboard(**write_and_reload_all(tables, output_path))


def _unpivot_metrics(
    panel: str, df: DataFrame, metrics: Mapping[str, str]
) -> DataFrame:
    """Unpivot to one row per metric and non-null subject (the first column of ``df``)."""
    subject = column(df.columns[0])
    wide_df = df.filter(subject.isNotNull()).select(
        lit(panel).alias("panel"),
        subject.cast("string").alias("subject"),
        *(col(name).cast("double").alias(metric) for name, metric in metrics.items()),
    )
    return wide_df.unpivot(
        ["panel", "subject"], list(metrics.values()), "metric", "figure"
    )
