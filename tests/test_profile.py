import pytest

from flowlab.plans import cleaning, profile
from tests.conftest import assert_same

CASES = [
    (profile.attack_category_counts, profile.ATTACK_CATEGORY_COUNTS_SQL),
    (profile.row_counts, profile.ROW_COUNTS_SQL),
    (profile.blank_attack_counts, profile.BLANK_ATTACK_COUNTS_SQL),
    (profile.unused_service_count, profile.UNUSED_SERVICE_COUNT_SQL),
    (profile.distinct_attack_values, profile.DISTINCT_ATTACK_VALUES_SQL),
    (profile.category_value_counts, profile.CATEGORY_VALUE_COUNTS_SQL),
    (profile.proto_service_levels, profile.PROTO_SERVICE_LEVELS_SQL),
    (profile.byte_moments, profile.BYTE_MOMENTS_SQL),
    (profile.traffic_totals, profile.TRAFFIC_TOTALS_SQL),
    (profile.interpacket_stats, profile.INTERPACKET_STATS_SQL),
    (profile.interpacket_load_correlation, profile.INTERPACKET_LOAD_CORRELATION_SQL),
    (profile.category_distributions, profile.CATEGORY_DISTRIBUTIONS_SQL),
    (profile.duration_histogram, profile.DURATION_HISTOGRAM_SQL),
    (profile.flow_preview, profile.FLOW_PREVIEW_SQL),
    (profile.top_values, profile.TOP_VALUES_SQL),
    (profile.modal_values, profile.MODAL_VALUES_SQL),
    (profile.rarest_protocols, profile.RAREST_PROTOCOLS_SQL),
    (profile.label_category_crosstab, profile.LABEL_CATEGORY_CROSSTAB_SQL),
    (profile.flow_rates, profile.FLOW_RATES_SQL),
    (cleaning.clean_service_names, cleaning.CLEAN_SERVICE_NAMES_SQL),
    (cleaning.clean_attack_categories, cleaning.CLEAN_ATTACK_CATEGORIES_SQL),
    (cleaning.format_flow_times, cleaning.FORMAT_FLOW_TIMES_SQL),
    (cleaning.attack_text_functions, cleaning.ATTACK_TEXT_FUNCTIONS_SQL),
    (cleaning.flow_math_functions, cleaning.FLOW_MATH_FUNCTIONS_SQL),
    (cleaning.modelling_columns, cleaning.MODELLING_COLUMNS_SQL),
    (cleaning.normal_flows, cleaning.NORMAL_FLOWS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, duck, root, job, sql):
    assert_same(job(spark, root), duck, sql)
