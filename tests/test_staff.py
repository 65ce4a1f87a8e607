import pytest

from cairn.plans import staff
from tests.conftest import data_dir
from tests.oracle import assert_matches, duck

CASES = [
    (staff.largest_department_ratios, staff.LARGEST_DEPARTMENT_RATIOS_SQL),
    (staff.employee_pay_team_details, staff.EMPLOYEE_PAY_TEAM_DETAILS_SQL),
    (staff.team_day_charges, staff.TEAM_DAY_CHARGES_SQL),
    (staff.team_headcounts, staff.TEAM_HEADCOUNTS_SQL),
    (staff.committee_members, staff.COMMITTEE_MEMBERS_SQL),
    (staff.committee_coverage, staff.COMMITTEE_COVERAGE_SQL),
    (staff.expected_profit, staff.EXPECTED_PROFIT_SQL),
    (staff.lowest_paid_rarest_hours, staff.LOWEST_PAID_RAREST_HOURS_SQL),
    (staff.grade_one_share_by_department, staff.GRADE_ONE_SHARE_BY_DEPARTMENT_SQL),
    (staff.pension_status_counts, staff.PENSION_STATUS_COUNTS_SQL),
    (staff.country_salary_summary, staff.COUNTRY_SALARY_SUMMARY_SQL),
    (staff.duplicate_first_names, staff.DUPLICATE_FIRST_NAMES_SQL),
    (staff.committee_salary_classes, staff.COMMITTEE_SALARY_CLASSES_SQL),
    (staff.department_start_year_counts, staff.DEPARTMENT_START_YEAR_COUNTS_SQL),
    (staff.top_paid_by_initial, staff.TOP_PAID_BY_INITIAL_SQL),
    (staff.department_fte_counts, staff.DEPARTMENT_FTE_COUNTS_SQL),
    (staff.highest_paid_unenrolled, staff.HIGHEST_PAID_UNENROLLED_SQL),
    (staff.effective_salary_over, staff.EFFECTIVE_SALARY_OVER_SQL),
    (staff.missing_tax_code, staff.MISSING_TAX_CODE_SQL),
    (staff.team_members_by_name, staff.TEAM_MEMBERS_BY_NAME_SQL),
    (staff.department_full_names, staff.DEPARTMENT_FULL_NAMES_SQL),
    (staff.first_name_missing_by_department, staff.FIRST_NAME_MISSING_BY_DEPARTMENT_SQL),
    (staff.department_rank_by_headcount, staff.DEPARTMENT_RANK_BY_HEADCOUNT_SQL),
    (staff.impute_median_salary, staff.IMPUTE_MEDIAN_SALARY_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("fn,sql", CASES, ids=[f.__name__ for f, _ in CASES])
def test_staff_matches_sql(spark, scale, fn, sql):
    base = data_dir(scale)
    assert_matches(fn(spark, base), duck(base), sql)
