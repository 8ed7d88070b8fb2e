from pyspark.sql import functions as F

from tessera.plans import census, salaries, wealth

PEOPLE = "person_id long, age int, sex string, salary string, country string, education string, marital string, race string, hours int, occupation string"


def _people(spark, rows):
    return spark.createDataFrame(rows, PEOPLE)


def test_quartiles_interpolate(spark):
    rows = [(i, a, "Male", ">50K", "X", "Masters", "Divorced", "r", 10, "o") for i, a in enumerate([1, 2, 3, 4])]
    prof = census.age_profile(_people(spark, rows)).first()
    assert (prof.q25, prof.q50, prof.q75, prof.min, prof.max, prof.n) == (1.75, 2.5, 3.25, 1, 4, 4)


def test_age_bins_are_right_closed(spark):
    ages = [16, 17, 35, 36, 70, 71, 100, 101]
    rows = [(i, a, "Male", "<=50K", None, None, None, None, 10, "o") for i, a in enumerate(ages)]
    got = [r.AgeGroup for r in census.age_groups(_people(spark, rows)).orderBy("person_id").collect()]
    assert got == [None, "young", "young", "adult", "adult", "retiree", "retiree", None]


def test_top_age_group_keeps_empty_groups_and_first_on_ties(spark):
    rows = [(1, 20, "Male", ">50K", None, None, None, None, 1, "o"), (2, 50, "Male", ">50K", None, None, None, None, 1, "o")]
    got = {r.AgeGroup: r for r in census.top_age_group(_people(spark, rows)).collect()}
    assert got["retiree"].people == 0 and got["retiree"].rate is None and got["retiree"].high_earners == 0
    assert got["young"].is_top and not got["adult"].is_top


def test_education_subset_but_not_equal(spark):
    rows = [(1, 30, "Male", ">50K", None, "Masters", None, None, 1, "o"), (2, 30, "Male", "<=50K", None, "HS-grad", None, None, 1, "o")]
    r = census.education_check(_people(spark, rows)).first()
    assert (r.is_equal, r.is_subset) == (False, True)


def test_occupation_filter_boundaries(spark):
    rows = [(1, 40, "M", None, None, None, None, None, 6, "a"), (2, 40, "M", None, None, None, None, None, 6, "a"),
            (3, 41, "M", None, None, None, None, None, 5, "b"), (4, 41, "M", None, None, None, None, None, 6, "c")]
    kept = [r.person_id for r in census.occupation_filter(_people(spark, rows)).collect()]
    assert kept == [4]


SAL = "id long, experience_level string, job_title string, salary long, salary_in_usd long, employee_residence string"


def test_top_earner_compares_local_salary_with_usd_maximum(spark):
    rows = [(1, "SE", "a", 100, 50, "US"), (2, "SE", "a", 90, 100, "DE"), (3, "MI", "b", 7, 7, "FR"), (4, None, "b", 3, 3, "X")]
    df = spark.createDataFrame(rows, SAL)
    local = {r.experience_level: r.id for r in salaries.salary_top_earners(df, "salary").collect()}
    usd = {r.experience_level: r.id for r in salaries.salary_top_earners(df, "salary_in_usd").collect()}
    assert local == {"SE": 1, "MI": 3, None: 4}
    assert usd == {"SE": 2, "MI": 3, None: 4}


def test_row_ids_are_contiguous(spark):
    rows = [(i, "SE", f"t{i % 7}", i, i, "X") for i in range(50)]
    ids = [r.row_id for r in salaries.salary_stats_ranked(spark.createDataFrame(rows, SAL)).collect()]
    assert sorted(ids) == list(range(7))


def test_named_levels_round_trip(spark):
    from tessera.session import work_dir

    rows = [(1, "SE", 10, "US"), (2, "MI", 20, "DE"), (3, "EX", 99, "FR"), (4, None, 98, "X")]
    top = spark.createDataFrame(rows, "id long, experience_level string, biggest_salary long, employee_residence string")
    assert salaries.salary_named_levels(spark, top, work_dir(spark, "t")).first().salary_in_usd == 20


def test_leading_amount(spark):
    df = spark.createDataFrame([("$25.9 Billion",), ("70",), ("$-3.1 Billion",), (None,), ("$60 Billion",)], "t string")
    assert [r[0] for r in df.select(wealth.leading_amount(F.col("t"))).collect()] == [25, None, None, None, 60]


def test_rich_people_filters_and_recodes(spark):
    people = spark.createDataFrame(
        [(1, "a", "$61.0 Billion", "1950-01-01", 70, "England"), (2, "b", "$60.9 Billion", "1950-01-01", 70, "France"),
         (3, "c", "$99 Billion", "1950-01-01", None, "France"), (4, "d", "$75 Billion", "1950-01-01", 40, "Atlantis")],
        wealth.PEOPLE_SCHEMA,
    )
    countries = spark.createDataFrame([("United Kingdom",), ("France",)], "country string")
    out = wealth.rich_people(people, countries).collect()
    assert [(r.rank, r.net_worth, r.nationality) for r in out] == [(1, "61", "United Kingdom")]


def test_include_lowest_and_sex_filter(spark):
    rows = [(1, 16, "Male", ">50K", None, None, "Divorced", None, 1, "o"),
            (2, 30, "Female", ">50K", None, None, "Married-civ-spouse", None, 1, "o"),
            (3, 30, "Male", "<=50K", None, None, "Married-civ-spouse", None, 1, "o")]
    df = _people(spark, rows)
    got = {r.person_id: r.AgeGroup for r in census.age_groups(df, include_lowest=True).collect()}
    assert got[1] == "young"
    men = census.marriage_income(df, sex="Male").first()
    assert (men.married_rate, men.other_rate) == (0.0, 1.0)


def test_split_valid(spark):
    from tessera.operators.quality import split_valid

    df = spark.createDataFrame([(1, "a"), (None, "b"), (3, None)], "id int, name string")
    valid, rejected = split_valid(df, [(F.col("id").isNotNull(), "no id"), (F.col("name").isNotNull(), "no name")])
    assert [r.id for r in valid.collect()] == [1]
    assert sorted(r.reason for r in rejected.collect()) == ["no id", "no name"]
