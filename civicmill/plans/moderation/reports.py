"""Standard moderation reports. Each uses a pruned, filtered scan and shuffles only partial aggregates."""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civicmill.operators.aggregates import (
    flag_totals,
    pivot_series,
    share_of_total,
    unpivot_totals,
    weighted_count,
)
from civicmill.operators.filters import (
    classify_by_substring,
    filter_date_range,
    filter_flags,
    filter_in,
    recode_labels,
)
from civicmill.operators.joins import with_rate_per_million
from civicmill.operators.ranking import sort_report, top_k
from civicmill.plans.moderation.facts import (
    ACTIONS,
    DEFAULTS,
    MONTH,
    Settings,
    sum_actions_by,
    filter_recent_period,
    filter_series_period,
    sum_monthly_actions,
    filter_removals,
)
from civicmill.sources.moderation_schema import (
    CATEGORY_LABELS,
    CODE_LABELS,
    KEYWORD_LABELS,
    REMOVAL_FLAGS,
)

RATE = "actions_per_million_users"


def platform_totals(facts: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Sum removals of recently posted content per reported platform, largest total first."""
    recent_content = filter_date_range(
        filter_removals(facts), "content_date", settings.content_since
    )
    rates = _compute_platform_rates(
        sum_actions_by(recent_content, ["platform_name"]), [], settings
    )
    return sort_report(rates, [F.desc_nulls_last(ACTIONS), "platform"])


def platform_series(facts: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Sum removals per month and reported platform."""
    return sort_report(_compute_monthly_rates(facts, settings), [MONTH, "platform"])


def platform_series_wide(facts: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Pivot monthly removal rates to one column per reported platform."""
    wide = pivot_series(
        _compute_monthly_rates(facts, settings),
        MONTH,
        "platform",
        RATE,
        list(settings.monthly_users),
    )
    return sort_report(
        wide.toDF(*[name.lower() for name in wide.columns]), [MONTH]
    ).drop("sort_order")


def product_series(facts: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Sum product listing removals per month across all platforms."""
    products = filter_flags(
        facts, any_of=REMOVAL_FLAGS, all_of=["content_type_product"]
    )
    return sort_report(
        sum_monthly_actions(filter_series_period(products, settings)), [MONTH]
    )


def by_automation(facts: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Sum recent decisions by automation level."""
    return _build_code_breakdown(
        facts,
        settings,
        "automated_decision",
        "automation_label",
        F.desc_nulls_last(ACTIONS),
    )


def by_ground(facts: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Sum recent decisions by decision ground."""
    return _build_code_breakdown(
        facts, settings, "decision_ground", "reason_label", F.desc_nulls_last(ACTIONS)
    )


def by_source(facts: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Sum recent decisions by source type, smallest total first."""
    return _build_code_breakdown(
        facts, settings, "source_type", "source_label", F.asc_nulls_last(ACTIONS)
    )


def by_account_type(facts: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Sum recent terminations and suspensions by account type, with each type's percentage of the total."""
    sanctions = filter_in(facts, "decision_account", CODE_LABELS["decision_account"])
    totals = _build_code_breakdown(
        sanctions, settings, "account_type", "account_label", F.desc_nulls_last(ACTIONS)
    )
    shares = share_of_total(totals, ACTIONS, "share_percent", scale=100.0)
    return shares.select(
        "account_type", "account_label", ACTIONS, "share_percent", "sort_order"
    ).orderBy("sort_order")


def sum_recent_removals_by_flag(
    facts: DataFrame, flags: Iterable[str], settings: Settings = DEFAULTS
) -> DataFrame:
    """Sum recent removals per ``flag``, as input for the category and keyword reports."""
    totals = flag_totals(
        filter_recent_period(filter_removals(facts), settings), flags, "count"
    )
    return unpivot_totals(totals, flags, "flag", ACTIONS)


def by_category(totals: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Return the category totals from :func:`sum_recent_removals_by_flag`, smallest first."""
    labelled = _label_flag_totals(totals, CATEGORY_LABELS, "statement_category")
    return sort_report(labelled, [F.asc_nulls_last(ACTIONS), "statement_category"])


def by_keyword(totals: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Return the keyword totals from :func:`sum_recent_removals_by_flag`, smallest first."""
    return sort_report(
        _label_flag_totals(totals, KEYWORD_LABELS, "keyword"),
        [F.asc_nulls_last(ACTIONS), "keyword"],
    )


def leading_keywords(totals: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Return the keywords with the highest totals from :func:`sum_recent_removals_by_flag`."""
    labelled = _label_flag_totals(totals, KEYWORD_LABELS, "keyword")
    return top_k(
        labelled, [F.desc_nulls_last(ACTIONS), "keyword"], settings.n_top_keywords
    )


def filter_reported_platforms(facts: DataFrame, settings: Settings) -> DataFrame:
    """Filter facts to the reported platforms, mapping name variants to a canonical ``platform`` column."""
    return classify_by_substring(
        facts, "platform_name", settings.platform_rules, "platform"
    )


def with_user_rate(totals: DataFrame, settings: Settings) -> DataFrame:
    """Add the decisions per million monthly users of each row's ``platform``."""
    return with_rate_per_million(
        totals, settings.monthly_users, "platform", ACTIONS, RATE
    )


def _compute_monthly_rates(facts: DataFrame, settings: Settings) -> DataFrame:
    totals_by_name = sum_monthly_actions(
        filter_series_period(filter_removals(facts), settings), ["platform_name"]
    )
    return _compute_platform_rates(totals_by_name, [MONTH], settings)


def _compute_platform_rates(
    totals_by_name: DataFrame, keys: list[str], settings: Settings
) -> DataFrame:
    # Match platform names after aggregating, so matching runs once per spelling instead of once per fact row.
    totals = weighted_count(
        filter_reported_platforms(totals_by_name, settings),
        [*keys, "platform"],
        ACTIONS,
        ACTIONS,
    )
    return with_user_rate(totals, settings)


def _build_code_breakdown(
    facts: DataFrame,
    settings: Settings,
    code_col: str,
    label_col: str,
    sort_expr: Column,
) -> DataFrame:
    totals = sum_actions_by(
        filter_in(
            filter_recent_period(facts, settings), code_col, CODE_LABELS[code_col]
        ),
        [code_col],
    )
    labelled = recode_labels(totals, code_col, CODE_LABELS[code_col], label_col)
    return sort_report(
        labelled.select(code_col, label_col, ACTIONS), [sort_expr, code_col]
    )


def _label_flag_totals(
    totals: DataFrame, labels: Mapping[str, str], label_col: str
) -> DataFrame:
    return recode_labels(
        filter_in(totals, "flag", labels), "flag", labels, label_col
    ).select("flag", label_col, ACTIONS)
