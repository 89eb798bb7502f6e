"""The DuckDB statement of each job that has one, keyed by job name.

Current-table expressions are prefixed as each statement needs them.
"""

from __future__ import annotations

from kensa.plans.sql import load, with_current

_NEEDS = {
    "daily_area_sales": ("lines", "returns", "budgets"),
    "orphan_transaction_lines": ("lines",),
    "master_attribute_mismatches": ("lines",),
    "sales_above_list_price": ("lines",),
    "profit_formula_violations": ("lines",),
    "same_day_shipping_violations": ("lines",),
    "top_customers_by_sales": ("lines",),
    "top_products_by_area": ("lines",),
    "monthly_area_achievement": ("lines", "budgets"),
    "category_budget_achievement": ("lines", "budgets"),
    "monthly_area_budget": ("budgets",),
    "unbudgeted_sales_months": ("lines", "budgets"),
    "returns_by_area_month": ("lines", "returns"),
    "delete_old_transactions": ("lines",),
    "validate_mart_days": ("lines",),
    "discount_distribution_distance": ("lines",),
    "append_transaction_files": ("typed",),
    "reload_staging": ("typed",),
    "validate_warehouse_transactions": ("lines", "typed"),
    "products_bought_together": ("lines",),
    "weather_sales_days": ("lines", "precipitation", "temperature"),
    "precipitation_above_daily_max": ("precipitation",),
    "incomplete_weather_records": ("precipitation", "temperature"),
    "validate_warehouse_keys": ("returns", "precipitation", "temperature"),
}

_PLAIN = ("duplicate_row_ids", "customer_address_mismatches", "transaction_column_profile",
          "missing_with_sentinels", "lines_missed_by_mart", "feed_file_manifest",
          "validate_maker_feed", "validate_return_feed", "validate_budget_feed",
          "validate_post_code_feed", "validate_area_manager_feed", "typed_transaction_feed",
          "load_customer_master", "load_product_master", "load_post_codes", "load_makers",
          "load_area_managers", "copy_files_by_pattern", "stream_file_checks",
          "validate_transaction_feed", "validate_customer_feed", "validate_product_feed",
          "validate_precipitation_feed", "validate_temperature_feed", "validate_staging_keys",
          "quarantine_invalid_transactions", "declared_checks")

# Feed suites and the tables they check, in the order of the daily and master runs.
FEED_SUITES = (("validate_maker_feed", "maker_master"), ("validate_area_manager_feed", "area_managers"),
               ("validate_post_code_feed", "post_code_data"), ("validate_customer_feed", "customer_master"),
               ("validate_product_feed", "product_master"), ("validate_budget_feed", "budget_master"),
               ("validate_transaction_feed", "transaction_data"), ("validate_return_feed", "return_marks"),
               ("validate_precipitation_feed", "precipitation_obs"),
               ("validate_temperature_feed", "temperature_obs"))


def all_feed_results() -> str:
    """Every feed suite's results with the suite and upper-case table name."""
    return "\nUNION ALL\n".join(
        f"SELECT '{suite}' AS suite, '{table.upper()}' AS dataset, * FROM (\n{load(suite)}\n)"
        for suite, table in FEED_SUITES)

_CURRENT_TABLES = {
    "load_transactions": "lines",
    "resume_transaction_load": "lines",
    "stream_transaction_load": "lines",
    "load_returns": "returns",
    "stream_return_load": "returns",
    "load_budgets": "budgets",
    "load_precipitation": "precipitation",
    "load_temperature": "temperature",
    "stream_weather_load": "precipitation",
}


def statements() -> dict[str, str]:
    out = {name: load(name) for name in _PLAIN}
    for name, tables in _NEEDS.items():
        out[name] = with_current(load(name), *tables)
    for name, table in _CURRENT_TABLES.items():
        out[name] = with_current(f"SELECT * FROM {table}", table)
    results = all_feed_results()
    out["export_check_results"] = (
        "SELECT dataset, check_id, metric, value, outcome, TIMESTAMP '2024-12-31 23:59:59' AS run_ts "
        f"FROM ({results})")
    out["quality_gate"] = (
        "SELECT suite, count(*) AS checks, count(*) FILTER (WHERE outcome = 'fail') AS failed, "
        f"count(*) FILTER (WHERE outcome = 'fail') = 0 AS passed FROM ({results}) GROUP BY suite")
    return out
