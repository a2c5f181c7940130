"""Jobs that train a model, write its predictions, and report evaluation metrics to a table and the log."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stocklane.functions.months import Period
from stocklane.models.demand import forecast_demand, compute_forecast_error
from stocklane.models.late_orders import LateOrderModel, prepare_order_lines
from stocklane.models.logistic import evaluate_predictions
from stocklane.models.registry import get_current_model_location, publish_model
from stocklane.models.segments import segment_suppliers
from stocklane.models.stockouts import StockoutModel, build_stockout_features
from stocklane.operators.kpis.supplier_risk import (
    compute_delivery_performance,
    filter_by_year,
)
from stocklane.operators.procurement.order_lines import get_current_order_lines
from stocklane.operators.stock.positions import monthly_demand, monthly_stock
from stocklane.operators.stock.replenishment import plan_replenishment
from stocklane.plans.marts.access import open_marts
from stocklane.policy import REVIEW_YEAR
from stocklane.sources.outputs import OutputFolder
from stocklane.sources.scratch import resolve_folder_or_scratch, materialize_to_parquet
from stocklane.sources.storage import Location, PathLike
from stocklane.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)


def demand_forecast(
    spark: SparkSession,
    input_dir: PathLike,
    output_dir: PathLike | None = None,
    first_month: int = REVIEW_YEAR * 100 + 10,
    last_month: int = REVIEW_YEAR * 100 + 12,
) -> DataFrame:
    """Forecast each position's monthly sales from the history before ``first_month`` and include the actuals.

    Forecast error is reported against a naive baseline that repeats the last observed month.
    """
    warehouse = Warehouse(spark, input_dir)
    period = Period.between(first_month, last_month)
    demand = materialize_to_parquet(
        monthly_demand(warehouse.table("fact_sales"), warehouse.dates)
    )
    origin = period.first - 1
    forecasts = forecast_demand(
        demand, warehouse.table("dim_product"), origin, period.last - origin
    )

    outputs = OutputFolder(spark, output_dir)
    saved_forecasts = outputs.write("demand_forecast", forecasts)
    _write_quality_report(
        outputs, "demand_forecast_error", compute_forecast_error(saved_forecasts)
    )
    return saved_forecasts.drop("origin_units")


def replenishment_plan(
    spark: SparkSession,
    input_dir: PathLike,
    forecast_dir: PathLike | None = None,
    output_dir: PathLike | None = None,
    first_month: int = REVIEW_YEAR * 100 + 10,
    last_month: int = REVIEW_YEAR * 100 + 12,
) -> DataFrame:
    """Write each position's monthly net requirements in units, as of the day before ``first_month``.

    ``forecast_dir`` holds the ``demand_forecast`` output for these months. If omitted, the forecast is run first.
    """
    warehouse = Warehouse(spark, input_dir)
    period = Period.between(first_month, last_month)
    forecast_folder = OutputFolder(spark, forecast_dir)
    if forecast_dir is None:
        demand_forecast(
            spark, input_dir, forecast_folder.location, first_month, last_month
        )
    forecasts = forecast_folder.read("demand_forecast").filter(
        period.has_month("yearmonth")
    )
    origin = period.first - 1
    stock = monthly_stock(
        warehouse.table("fact_inventory_snapshot", around=Period(origin, origin)),
        warehouse.dates,
    )
    order_lines = get_current_order_lines(warehouse.table("fact_purchase_orders"))
    plan = plan_replenishment(forecasts, stock, order_lines, warehouse.dates, origin)
    return OutputFolder(spark, output_dir).write("replenishment_plan", plan)


def po_late_risk(
    spark: SparkSession,
    input_dir: PathLike,
    model_dir: PathLike | None = None,
    output_dir: PathLike | None = None,
    year: int = REVIEW_YEAR,
) -> DataFrame:
    """Train the late-order model on prior years, publish it, and score the order lines placed in ``year``."""
    warehouse = Warehouse(spark, input_dir)
    order_lines = materialize_to_parquet(_load_dated_lines(warehouse))
    model_folder = resolve_folder_or_scratch(spark, model_dir, "late-order-model")
    publish_model(
        model_folder,
        LateOrderModel.fit(order_lines, warehouse.table("dim_supplier"), year).save,
    )
    return _score_lines(
        warehouse, order_lines, model_folder, OutputFolder(spark, output_dir), year
    )


def score_orders(
    spark: SparkSession,
    input_dir: PathLike,
    model_dir: PathLike,
    output_dir: PathLike | None = None,
    year: int = REVIEW_YEAR,
) -> DataFrame:
    """Score the order lines placed in ``year`` with the published late-order model, without retraining."""
    warehouse = Warehouse(spark, input_dir)
    outputs = OutputFolder(spark, output_dir)
    return _score_lines(
        warehouse,
        _load_dated_lines(warehouse),
        Location(spark, model_dir),
        outputs,
        year,
    )


def stockout_risk(
    spark: SparkSession,
    input_dir: PathLike,
    model_dir: PathLike | None = None,
    output_dir: PathLike | None = None,
    year: int = REVIEW_YEAR,
) -> DataFrame:
    """Train the stockout model on prior years, publish it, and score the in-stock position-months in ``year``."""
    features = materialize_to_parquet(_load_stocked_months(Warehouse(spark, input_dir)))
    model_folder = resolve_folder_or_scratch(spark, model_dir, "stockout-model")
    publish_model(model_folder, StockoutModel.fit(features, year).save)
    return _score_months(features, model_folder, OutputFolder(spark, output_dir), year)


def score_stock(
    spark: SparkSession,
    input_dir: PathLike,
    model_dir: PathLike,
    output_dir: PathLike | None = None,
    year: int = REVIEW_YEAR,
) -> DataFrame:
    """Score the in-stock position-months in ``year`` with the published stockout model, without retraining."""
    period = Period.year(year)
    features = _load_stocked_months(
        Warehouse(spark, input_dir), Period(period.first - 11, period.last + 1)
    )
    return _score_months(
        features, Location(spark, model_dir), OutputFolder(spark, output_dir), year
    )


def supplier_segments(
    spark: SparkSession,
    input_dir: PathLike,
    marts_dir: PathLike | None = None,
    year: int = REVIEW_YEAR,
    segments: int = 4,
) -> DataFrame:
    """Segment the year's suppliers into risk profiles by fill rate, late share and delay."""
    order_years = open_marts(
        spark, input_dir, marts_dir, Period.year(year)
    ).order_years()
    return segment_suppliers(
        compute_delivery_performance(filter_by_year(order_years, year)), segments
    )


def _load_dated_lines(warehouse: Warehouse) -> DataFrame:
    return prepare_order_lines(
        get_current_order_lines(warehouse.table("fact_purchase_orders")),
        warehouse.dates,
    )


def _load_stocked_months(
    warehouse: Warehouse, period: Period | None = None
) -> DataFrame:
    snapshots = warehouse.table("fact_inventory_snapshot", around=period)
    return build_stockout_features(monthly_stock(snapshots, warehouse.dates))


def _score_lines(
    warehouse: Warehouse,
    order_lines: DataFrame,
    model_dir: Location,
    outputs: OutputFolder,
    year: int,
) -> DataFrame:
    model = LateOrderModel.load(get_current_model_location(model_dir))
    scored = model.score(
        order_lines.filter(F.col("order_year") == year), warehouse.table("dim_supplier")
    )
    predictions = outputs.write("po_late_risk", scored)
    _write_quality_report(
        outputs,
        "po_late_risk_quality",
        evaluate_predictions(predictions, "late_probability", "is_late"),
    )
    return predictions


def _score_months(
    features: DataFrame, model_dir: Location, outputs: OutputFolder, year: int
) -> DataFrame:
    model = StockoutModel.load(get_current_model_location(model_dir))
    predictions = outputs.write(
        "stockout_risk",
        model.score(features.filter(Period.year(year).has_index("month"))),
    )
    metrics = evaluate_predictions(predictions, "stockout_probability", "stocked_out")
    _write_quality_report(outputs, "stockout_risk_quality", metrics)
    return predictions


def _write_quality_report(outputs: OutputFolder, name: str, metrics: DataFrame) -> None:
    logger.info("%s: %s", name, outputs.write(name, metrics).first().asDict())
