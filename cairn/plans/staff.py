"""Staff database analyses: employees, teams, pay details and committee membership.

Each function takes the SparkSession and the folder holding the tables, plus the question's
parameters, and returns a DataFrame. Where SQL states the answer exactly, a ``*_SQL`` constant
beside the function gives it over tables registered as views under their own names.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cairn.operators.quantiles import exact_quantile
from cairn.operators.relational import number_small, rank_small, rows_at_extreme, top_k_with_ties, with_position
from cairn.sources.tables import load

EMPLOYEE_COLUMNS = [
    "id", "first_name", "last_name", "email", "department", "country", "team_id", "pay_detail_id",
    "grade", "salary", "fte_hours", "start_date", "pension_enrol",
]


def _teams(spark: SparkSession, base_dir: str) -> DataFrame:
    """Teams with ``charge_cost`` read as a whole number; text that is not one fails the job."""
    t = load(spark, base_dir, "teams")
    return t.select(
        F.col("id").alias("team_id"), F.col("name").alias("team_name"),
        F.trim(F.col("charge_cost")).cast("int").alias("charge_cost"),
    )


def largest_department_ratios(spark: SparkSession, base_dir: str) -> DataFrame:
    """Staff of the largest department(s), each salary and fte_hours as a percentage of the department mean."""
    emp = load(spark, base_dir, "employees")
    dept = (
        emp.where(F.col("department").isNotNull())
        .groupBy("department")
        .agg(F.count(F.lit(1)).alias("n"), F.avg("salary").alias("mean_salary"), F.avg("fte_hours").alias("mean_fte"))
    )
    largest = top_k_with_ties(dept, "n", 1)
    out = emp.join(largest, "department")
    return out.select(
        "id", "first_name", "last_name", "department", "salary", "fte_hours",
        F.round(F.lit(100.0) * F.col("salary") / F.col("mean_salary"), 2).alias("salary_ratio"),
        F.round(F.lit(100) * F.col("fte_hours") / F.col("mean_fte"), 2).cast("double").alias("fte_ratio"),
    )


LARGEST_DEPARTMENT_RATIOS_SQL = """
WITH d AS (
  SELECT department, count(*) AS n, avg(salary) AS ms, avg(fte_hours::DECIMAL(18,6)) AS mf
  FROM employees WHERE department IS NOT NULL GROUP BY department),
t AS (SELECT * FROM d WHERE n = (SELECT max(n) FROM d))
SELECT e.id, e.first_name, e.last_name, e.department, e.salary, e.fte_hours,
       round(100.0 * e.salary / t.ms, 2) AS salary_ratio,
       round((100 * e.fte_hours::DECIMAL(18,6) / t.mf)::DECIMAL(18,6), 2)::DOUBLE AS fte_ratio
FROM employees e JOIN t ON e.department = t.department
"""


def employee_pay_team_details(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every employee with local bank details (when present) and team name; no row dropped or repeated."""
    emp = load(spark, base_dir, "employees")
    pay = load(spark, base_dir, "pay_details").select(
        F.col("id").alias("pay_detail_id"), "local_account_no", "local_sort_code"
    )
    teams = _teams(spark, base_dir).select("team_id", "team_name")
    return (
        emp.join(pay, "pay_detail_id", "left")
        .join(teams, "team_id", "left")
        .select(*EMPLOYEE_COLUMNS, "local_account_no", "local_sort_code", "team_name")
    )


EMPLOYEE_PAY_TEAM_DETAILS_SQL = """
SELECT e.*, p.local_account_no, p.local_sort_code, t.name AS team_name
FROM employees e
LEFT JOIN pay_details p ON p.id = e.pay_detail_id
LEFT JOIN teams t ON t.id = e.team_id
"""


def team_day_charges(spark: SparkSession, base_dir: str, min_charge: int = 5000) -> DataFrame:
    """Head count and total day charge per team, keeping teams whose total exceeds ``min_charge``."""
    heads = (
        load(spark, base_dir, "employees").where(F.col("team_id").isNotNull())
        .groupBy("team_id").agg(F.count(F.lit(1)).alias("no_employees"))
    )
    out = heads.join(_teams(spark, base_dir), "team_id")
    return out.select(
        "team_id", "team_name", "no_employees",
        (F.col("no_employees") * F.col("charge_cost")).cast("long").alias("total_day_charge"),
    ).where(F.col("total_day_charge") > min_charge)


TEAM_DAY_CHARGES_SQL = """
SELECT t.id AS team_id, t.name AS team_name, count(*) AS no_employees,
       (count(*) * CAST(trim(t.charge_cost) AS INTEGER))::BIGINT AS total_day_charge
FROM employees e JOIN teams t ON e.team_id = t.id
GROUP BY t.id, t.name, t.charge_cost
HAVING count(*) * CAST(trim(t.charge_cost) AS INTEGER) > 5000
"""


def team_headcounts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Employees per team, smallest first; no team or an unknown team forms one group."""
    heads = load(spark, base_dir, "employees").groupBy("team_id").agg(F.count(F.lit(1)).alias("n"))
    teams = _teams(spark, base_dir).select("team_id", "team_name", F.lit(True).alias("_known"))
    joined = heads.join(teams, "team_id", "left").select(
        F.when(F.col("_known"), F.col("team_id")).alias("team_id"), "team_name", "n"
    )
    groups = joined.groupBy("team_id", "team_name").agg(F.sum("n").cast("long").alias("no_employees"))
    ranked = number_small(
        groups,
        [F.col("no_employees").asc(), F.col("team_name").asc_nulls_last(), F.col("team_id").asc_nulls_last()],
    )
    return ranked.select("position", "team_id", "team_name", "no_employees")


TEAM_HEADCOUNTS_SQL = """
WITH g AS (
  SELECT t.id AS team_id, t.name AS team_name, count(*) AS no_employees
  FROM employees e LEFT JOIN teams t ON e.team_id = t.id
  GROUP BY t.id, t.name)
SELECT (row_number() OVER (ORDER BY no_employees, team_name NULLS LAST, team_id NULLS LAST))::INTEGER AS position,
       team_id, team_name, no_employees
FROM g
"""


def committee_members(spark: SparkSession, base_dir: str, committee: str = "Equality") -> DataFrame:
    """Distinct members of one named committee with contact details, longest-serving first."""
    emp = load(spark, base_dir, "employees")
    links = load(spark, base_dir, "employees_committees")
    chosen = load(spark, base_dir, "committees").where(F.col("name") == committee).select(F.col("id").alias("committee_id"))
    member_ids = links.join(chosen, "committee_id", "left_semi").select(F.col("employee_id").alias("id"))
    members = emp.join(member_ids, "id", "left_semi").select("id", "first_name", "last_name", "email", "start_date")
    ranked = with_position(members, [F.col("start_date").asc_nulls_last(), F.col("id").asc()])
    return ranked.select(F.col("position").cast("int"), "id", "first_name", "last_name", "email", "start_date")


COMMITTEE_MEMBERS_SQL = """
WITH m AS (
  SELECT DISTINCT e.id, e.first_name, e.last_name, e.email, e.start_date
  FROM employees e
  JOIN employees_committees ec ON ec.employee_id = e.id
  JOIN committees c ON c.id = ec.committee_id
  WHERE c.name = 'Equality')
SELECT (row_number() OVER (ORDER BY start_date NULLS LAST, id))::INTEGER AS position, * FROM m
"""


def committee_coverage(spark: SparkSession, base_dir: str) -> DataFrame:
    """Employees on at least one committee and on none."""
    emp = load(spark, base_dir, "employees").select("id")
    linked = (
        load(spark, base_dir, "employees_committees")
        .select(F.col("employee_id").alias("id")).distinct().withColumn("_on", F.lit(True))
    )
    j = emp.join(linked, "id", "left")
    return j.agg(
        F.count_if(F.col("_on").isNotNull()).alias("on_committee"),
        F.count_if(F.col("_on").isNull()).alias("off_committee"),
    )


COMMITTEE_COVERAGE_SQL = """
SELECT count(*) FILTER (WHERE id IN (SELECT employee_id FROM employees_committees)) AS on_committee,
       count(*) FILTER (WHERE id NOT IN (SELECT employee_id FROM employees_committees)) AS off_committee
FROM employees
"""


def expected_profit(spark: SparkSession, base_dir: str) -> DataFrame:
    """(48 weeks × 35 hours × team charge cost − salary) × fte_hours, in exact decimals."""
    emp = load(spark, base_dir, "employees")
    t = _teams(spark, base_dir).select("team_id", "charge_cost")
    j = emp.join(t, "team_id")
    gross = (F.lit(48 * 35) * F.col("charge_cost").cast("decimal(12,0)") - F.col("salary").cast("decimal(12,0)"))
    return j.select(
        "id", "first_name", "department", "salary", "fte_hours", "charge_cost",
        (gross * F.col("fte_hours")).cast("decimal(20,2)").alias("expected_profit"),
    )


EXPECTED_PROFIT_SQL = """
SELECT e.id, e.first_name, e.department, e.salary, e.fte_hours,
       CAST(trim(t.charge_cost) AS INTEGER) AS charge_cost,
       ((48 * 35 * CAST(trim(t.charge_cost) AS DECIMAL(12,0)) - e.salary::DECIMAL(12,0)) * e.fte_hours)::DECIMAL(20,2)
         AS expected_profit
FROM employees e JOIN teams t ON e.team_id = t.id
"""


def lowest_paid_rarest_hours(spark: SparkSession, base_dir: str, country: str = "Arvenia") -> DataFrame:
    """In one country, the lowest-paid employees among those on the least common fte_hours pattern."""
    emp = load(spark, base_dir, "employees")
    patterns = emp.where(F.col("fte_hours").isNotNull()).groupBy("fte_hours").agg(F.count(F.lit(1)).alias("n"))
    rarest = rows_at_extreme(patterns, "n", highest=False).select("fte_hours")
    cand = (
        emp.where((F.col("country") == country) & F.col("salary").isNotNull())
        .join(rarest, "fte_hours", "left_semi")
    )
    return rows_at_extreme(cand, "salary", highest=False).select("id", "first_name", "last_name", "fte_hours", "salary")


LOWEST_PAID_RAREST_HOURS_SQL = """
WITH p AS (SELECT fte_hours, count(*) AS n FROM employees WHERE fte_hours IS NOT NULL GROUP BY fte_hours),
r AS (SELECT fte_hours FROM p WHERE n = (SELECT min(n) FROM p)),
c AS (SELECT * FROM employees WHERE country = 'Arvenia' AND salary IS NOT NULL AND fte_hours IN (SELECT fte_hours FROM r))
SELECT id, first_name, last_name, fte_hours, salary FROM c WHERE salary = (SELECT min(salary) FROM c)
"""


def grade_one_share_by_department(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of each department's employees at grade 1; departments with none show zero."""
    emp = load(spark, base_dir, "employees")
    g = emp.groupBy("department").agg(
        F.count(F.lit(1)).alias("dept_total"), F.count_if(F.col("grade") == 1).alias("dept_grade1")
    )
    return g.withColumn("g1_proportion", F.col("dept_grade1") / F.col("dept_total"))


GRADE_ONE_SHARE_BY_DEPARTMENT_SQL = """
SELECT department, count(*) AS dept_total, count(*) FILTER (WHERE grade = 1) AS dept_grade1,
       (count(*) FILTER (WHERE grade = 1))::DOUBLE / count(*) AS g1_proportion
FROM employees GROUP BY department
"""


def pension_status_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Employees enrolled ('Yes'), not enrolled ('No') and of unknown status ('Unknown')."""
    emp = load(spark, base_dir, "employees")
    status = (
        F.when(F.col("pension_enrol"), "Yes").when(~F.col("pension_enrol"), "No").otherwise("Unknown")
    ).alias("pension_status")
    return emp.groupBy(status).agg(F.count(F.lit(1)).alias("n"))


PENSION_STATUS_COUNTS_SQL = """
SELECT CASE WHEN pension_enrol THEN 'Yes' WHEN NOT pension_enrol THEN 'No' ELSE 'Unknown' END AS pension_status,
       count(*) AS n
FROM employees GROUP BY 1
"""


def country_salary_summary(spark: SparkSession, base_dir: str, min_employees: int = 30) -> DataFrame:
    """Countries with more than ``min_employees`` rows: head count and mean salary, highest mean first."""
    emp = load(spark, base_dir, "employees").where(F.col("country").isNotNull())
    g = emp.groupBy("country").agg(F.count(F.lit(1)).alias("n_employees"), F.avg("salary").alias("avg_salary"))
    g = g.where(F.col("n_employees") > min_employees)
    ranked = number_small(g, [F.col("avg_salary").desc_nulls_last(), F.col("country").asc()])
    return ranked.select("position", "country", "n_employees", "avg_salary")


COUNTRY_SALARY_SUMMARY_SQL = """
WITH g AS (SELECT country, count(*) AS n_employees, avg(salary) AS avg_salary
           FROM employees WHERE country IS NOT NULL GROUP BY country HAVING count(*) > 30)
SELECT (row_number() OVER (ORDER BY avg_salary DESC NULLS LAST, country))::INTEGER AS position, * FROM g
"""


def duplicate_first_names(spark: SparkSession, base_dir: str) -> DataFrame:
    """First names held by at least two employee rows, most frequent first."""
    emp = load(spark, base_dir, "employees").where(F.col("first_name").isNotNull())
    g = emp.groupBy("first_name").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= 2)
    ranked = with_position(g, [F.col("n").desc(), F.col("first_name").asc()])
    return ranked.select(F.col("position").cast("int"), "first_name", "n")


DUPLICATE_FIRST_NAMES_SQL = """
WITH g AS (SELECT first_name, count(*) AS n FROM employees WHERE first_name IS NOT NULL
           GROUP BY first_name HAVING count(*) >= 2)
SELECT (row_number() OVER (ORDER BY n DESC, first_name))::INTEGER AS position, first_name, n FROM g
"""


def committee_salary_classes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct committee members by salary class: 'low' under 40000, 'high' from 40000, null unknown."""
    emp = load(spark, base_dir, "employees")
    members = emp.join(
        load(spark, base_dir, "employees_committees").select(F.col("employee_id").alias("id")), "id", "left_semi"
    )
    cls = F.when(F.col("salary") < 40000, "low").when(F.col("salary") >= 40000, "high").alias("salary_class")
    return members.groupBy(cls).agg(F.count_distinct("id").alias("n_employees"))


COMMITTEE_SALARY_CLASSES_SQL = """
SELECT CASE WHEN salary < 40000 THEN 'low' WHEN salary >= 40000 THEN 'high' END AS salary_class,
       count(DISTINCT id) AS n_employees
FROM employees WHERE id IN (SELECT employee_id FROM employees_committees)
GROUP BY 1
"""


def department_start_year_counts(spark: SparkSession, base_dir: str, year: int = 2003) -> DataFrame:
    """Employees per department whose start_date falls in the calendar ``year``."""
    emp = load(spark, base_dir, "employees")
    inside = F.col("start_date").between(F.lit(dt.date(year, 1, 1)), F.lit(dt.date(year, 12, 31)))
    return emp.where(inside).groupBy("department").agg(F.count(F.lit(1)).alias("n"))


DEPARTMENT_START_YEAR_COUNTS_SQL = """
SELECT department, count(*) AS n FROM employees
WHERE start_date BETWEEN DATE '2003-01-01' AND DATE '2003-12-31'
GROUP BY department
"""


def top_paid_by_initial(spark: SparkSession, base_dir: str, prefix: str = "A", k: int = 10) -> DataFrame:
    """The ``k`` highest-paid employees whose last name starts with ``prefix`` (case-sensitive)."""
    emp = load(spark, base_dir, "employees").where(F.col("last_name").startswith(prefix))
    order = [F.col("salary").desc_nulls_last(), F.col("id").asc()]
    top = emp.orderBy(*order).limit(k)
    return number_small(top, order).select("position", *EMPLOYEE_COLUMNS)


TOP_PAID_BY_INITIAL_SQL = """
SELECT (row_number() OVER (ORDER BY salary DESC NULLS LAST, id))::INTEGER AS position, *
FROM employees WHERE starts_with(last_name, 'A')
ORDER BY salary DESC NULLS LAST, id LIMIT 10
"""


def department_fte_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Employees per department and fte_hours pattern, ordered by department then hours."""
    emp = load(spark, base_dir, "employees")
    g = emp.groupBy("department", "fte_hours").agg(F.count(F.lit(1)).alias("n"))
    ranked = number_small(g, [F.col("department").asc_nulls_last(), F.col("fte_hours").asc_nulls_last()])
    return ranked.select("position", "department", "fte_hours", "n")


DEPARTMENT_FTE_COUNTS_SQL = """
WITH g AS (SELECT department, fte_hours, count(*) AS n FROM employees GROUP BY department, fte_hours)
SELECT (row_number() OVER (ORDER BY department NULLS LAST, fte_hours NULLS LAST))::INTEGER AS position, * FROM g
"""


def highest_paid_unenrolled(spark: SparkSession, base_dir: str, department: str = "Accounting") -> DataFrame:
    """Highest-paid employees of a department who are not enrolled in the pension (ties kept)."""
    emp = load(spark, base_dir, "employees").where(
        (F.col("department") == department) & (F.col("pension_enrol") == F.lit(False)) & F.col("salary").isNotNull()
    )
    return rows_at_extreme(emp, "salary").select("id", "first_name", "last_name", "salary")


HIGHEST_PAID_UNENROLLED_SQL = """
WITH c AS (SELECT * FROM employees WHERE department = 'Accounting' AND pension_enrol = false AND salary IS NOT NULL)
SELECT id, first_name, last_name, salary FROM c WHERE salary = (SELECT max(salary) FROM c)
"""


def effective_salary_over(spark: SparkSession, base_dir: str, threshold: int = 30000) -> DataFrame:
    """Employees whose fte_hours × salary, in exact decimals, exceeds ``threshold``."""
    emp = load(spark, base_dir, "employees")
    eff = (F.col("fte_hours") * F.col("salary").cast("decimal(12,0)")).cast("decimal(16,2)")
    return (
        emp.select("id", "first_name", "last_name", "fte_hours", "salary", eff.alias("effective_yearly_salary"))
        .where(F.col("effective_yearly_salary") > threshold)
    )


EFFECTIVE_SALARY_OVER_SQL = """
SELECT id, first_name, last_name, fte_hours, salary,
       (fte_hours * salary::DECIMAL(12,0))::DECIMAL(16,2) AS effective_yearly_salary
FROM employees WHERE fte_hours * salary > 30000
"""


def missing_tax_code(spark: SparkSession, base_dir: str) -> DataFrame:
    """Employees whose matched pay details have no local tax code."""
    emp = load(spark, base_dir, "employees")
    pay = load(spark, base_dir, "pay_details").where(F.col("local_tax_code").isNull()).select(
        F.col("id").alias("pay_detail_id")
    )
    return emp.join(pay, "pay_detail_id", "left_semi").select("id", "first_name", "last_name", "pay_detail_id")


MISSING_TAX_CODE_SQL = """
SELECT e.id, e.first_name, e.last_name, e.pay_detail_id
FROM employees e JOIN pay_details p ON p.id = e.pay_detail_id WHERE p.local_tax_code IS NULL
"""


def team_members_by_name(spark: SparkSession, base_dir: str, names: Sequence[str] = ("Atlas", "Beacon")) -> DataFrame:
    """Employees of any of the named teams, with the team name."""
    teams = _teams(spark, base_dir).where(F.col("team_name").isin(list(names))).select("team_id", "team_name")
    emp = load(spark, base_dir, "employees")
    return emp.join(teams, "team_id").select("id", "first_name", "last_name", "department", "team_id", "team_name")


TEAM_MEMBERS_BY_NAME_SQL = """
SELECT e.id, e.first_name, e.last_name, e.department, e.team_id, t.name AS team_name
FROM employees e JOIN teams t ON e.team_id = t.id WHERE t.name IN ('Atlas', 'Beacon')
"""


def department_full_names(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each employee's department and full name, positioned by department, last name and id."""
    emp = load(spark, base_dir, "employees")
    full = F.when(F.col("first_name").isNull() & F.col("last_name").isNull(), F.lit(None)).otherwise(
        F.concat_ws(" ", "first_name", "last_name")
    )
    rows = emp.select("id", "department", "first_name", "last_name", full.alias("full_name"))
    order = [F.col("department").asc_nulls_last(), F.col("last_name").asc_nulls_last(), F.col("id").asc()]
    return with_position(rows, order).withColumn("position", F.col("position").cast("int"))


DEPARTMENT_FULL_NAMES_SQL = """
SELECT (row_number() OVER (ORDER BY department NULLS LAST, last_name NULLS LAST, id))::INTEGER AS position,
       id, department, first_name, last_name,
       CASE WHEN first_name IS NULL AND last_name IS NULL THEN NULL ELSE concat_ws(' ', first_name, last_name) END
         AS full_name
FROM employees
"""


def first_name_missing_by_department(spark: SparkSession, base_dir: str) -> DataFrame:
    """Departments with at least two employees lacking a first name."""
    emp = load(spark, base_dir, "employees").where(F.col("first_name").isNull())
    g = emp.groupBy("department").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= 2)
    ranked = number_small(g, [F.col("n").desc(), F.col("department").asc_nulls_last()])
    return ranked.select("position", "department", "n")


FIRST_NAME_MISSING_BY_DEPARTMENT_SQL = """
WITH g AS (SELECT department, count(*) AS n FROM employees WHERE first_name IS NULL
           GROUP BY department HAVING count(*) >= 2)
SELECT (row_number() OVER (ORDER BY n DESC, department NULLS LAST))::INTEGER AS position, department, n FROM g
"""


def department_rank_by_headcount(spark: SparkSession, base_dir: str) -> DataFrame:
    """Departments (null included) ranked by employee count, with gaps after ties."""
    g = load(spark, base_dir, "employees").groupBy("department").agg(F.count(F.lit(1)).alias("n"))
    return rank_small(g, [F.col("n").desc()])


DEPARTMENT_RANK_BY_HEADCOUNT_SQL = """
SELECT department, count(*) AS n, (rank() OVER (ORDER BY count(*) DESC))::INTEGER AS rnk
FROM employees GROUP BY department
"""


def impute_median_salary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Salaries with nulls filled by the exact median of the present salaries."""
    emp = load(spark, base_dir, "employees")
    med = exact_quantile(emp, "salary", 0.5)
    return emp.select("id", "salary", F.coalesce(F.col("salary").cast("double"), med).alias("salary_filled"))


IMPUTE_MEDIAN_SALARY_SQL = """
SELECT id, salary, coalesce(salary::DOUBLE, (SELECT quantile_cont(salary, 0.5) FROM employees)) AS salary_filled
FROM employees
"""
