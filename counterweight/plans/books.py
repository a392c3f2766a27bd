"""Load trade files and collateral agreements into typed tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from counterweight.model import AS_OF
from counterweight.operators import instruments
from counterweight.operators.collateral import TERMS_ORDER, get_effective_terms
from counterweight.sources.inputs import Data, Inputs
from counterweight.sources.outputs import Outputs
from counterweight.sources.scratch import stage


def instrument_line_routing(
    spark: SparkSession, data: Data, output: str | None = None
) -> DataFrame:
    """Split mixed trade files into one table per product and return the route of each line."""
    routed_df = stage(
        instruments.route_instruments(Inputs.of(spark, data)["instrument_lines"])
    )
    books = {
        f"{route}_book": instruments.book(routed_df, route)
        for route in instruments.BOOK_COLUMNS
    }
    Outputs(spark, output).publish_all(
        rejected_lines=instruments.rejected_lines(routed_df), **books
    )
    return routed_df.select("line_id", "file_name", "line_no", "route")


def swap_book_load(
    spark: SparkSession, data: Data, output: str | None = None
) -> DataFrame:
    """Load the interest-rate swaps and quarantine rejected lines."""
    return _load_book(Inputs.of(spark, data), Outputs(spark, output), "swap")


def fx_forward_book_load(
    spark: SparkSession, data: Data, output: str | None = None
) -> DataFrame:
    """Load the FX forwards and quarantine rejected lines."""
    return _load_book(Inputs.of(spark, data), Outputs(spark, output), "forward")


def swing_book_load(
    spark: SparkSession, data: Data, output: str | None = None
) -> DataFrame:
    """Load the gas swing contracts and quarantine rejected lines."""
    return _load_book(Inputs.of(spark, data), Outputs(spark, output), "swing")


def legacy_book_load(
    spark: SparkSession, data: Data, output: str | None = None
) -> DataFrame:
    """Load the swaps and forwards from legacy-layout files and quarantine rejected lines."""
    return _load_book(Inputs.of(spark, data), Outputs(spark, output), "legacy")


def counterparty_list(spark: SparkSession, data: Data) -> DataFrame:
    """List the counterparties in the trade files, in order, with a summary of their holdings."""
    lines_df = Inputs.of(spark, data)["instrument_lines"].filter("layout = 'current'")
    return instruments.list_counterparties(
        instruments.route_instruments(lines_df.select("line_id", "layout", "line_text"))
    )


def csa_terms_in_force(
    spark: SparkSession, data: Data, output: str | None = None, as_of: date = AS_OF
) -> DataFrame:
    """Upsert amendments into the table of current collateral terms per counterparty."""
    versions_df = get_effective_terms(Inputs.of(spark, data)["csa_terms"], as_of)
    return Outputs(spark, output).merge(
        "csa_terms", versions_df, ["counterparty"], TERMS_ORDER
    )


def _load_book(inputs: Inputs, outputs: Outputs, route: str) -> DataFrame:
    products, layout = (
        (instruments.NETTED_PRODUCTS, "legacy")
        if route == "legacy"
        else ([route], "current")
    )
    routed_df = stage(
        instruments.filter_product_lines(inputs["instrument_lines"], products, layout)
    )
    tables = {
        f"{route}_book": instruments.book(routed_df, route),
        f"rejected_{route}_lines": instruments.rejected_lines(routed_df),
    }
    return outputs.publish_all(**tables)[f"{route}_book"]
