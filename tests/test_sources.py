"""Landed-file readers, declared schemas and the versioned store.

All states, candidates, counts and files here are made up for the tests.
"""

import os

import pytest
from pyspark.sql import functions as F

from votedelta.plans.jobs import fetch_score_pages
from votedelta.sources import schemas
from votedelta.sources.landed import clean_headers, read_comma_file, read_semicolon_file
from votedelta.sources.store import TableStore, _new_version
from votedelta.sources.tables import SchemaMismatch, read_table


def test_clean_headers():
    assert clean_headers(["Office Category", "Jurisdiction.Name", "1st Total", "Name", "name", "  "]) == \
        ["office_category", "jurisdiction_name", "x_1st_total", "name", "name_2", "x"]


def test_comma_file_with_bare_carriage_returns(spark, scratch):
    path = os.path.join(scratch, "feed.csv")
    lines = ["Office Category,Jurisdiction Name,Reporting County Name,Name on Ballot,Political Party,Total Votes",
             'US Representative,1,Adams,"Doe, ""Jo""",Democratic,1234',
             "US Representative,2,Adams,Roe,Republican,",
             "US Representative,2,Adams,Poe,NA,NA"]
    with open(path, "w", newline="") as handle:
        handle.write("\r".join(lines))
    rows = read_comma_file(spark, path, schemas.COUNTY_RETURNS, line_sep="\r").collect()
    assert [tuple(r) for r in rows] == [
        ("US Representative", "1", "Adams", 'Doe, "Jo"', "Democratic", 1234),
        ("US Representative", "2", "Adams", "Roe", "Republican", None),
        ("US Representative", "2", "Adams", "Poe", None, None)]
    bad = os.path.join(scratch, "bad.csv")
    with open(bad, "w", newline="") as handle:
        handle.write("a,b\r1,2")
    with pytest.raises(ValueError):
        read_comma_file(spark, bad, schemas.COUNTY_RETURNS, line_sep="\r")


def test_semicolon_round_trip(spark, scratch):
    rows = [("BT", "01", "0001", "0104", "U.S. Representative District 3", 3, "1", "Ann Lee", None, "I",
             "DFL", 1, 1, 120, 61.5, 195)]
    path = os.path.join(scratch, "results.txt")
    with open(path, "w") as handle:
        handle.write(";".join("" if v is None else str(v) for v in rows[0]) + "\n")
    got = read_semicolon_file(spark, path).collect()
    assert [tuple(r) for r in got] == rows


def test_declared_schema_rejects_changed_layout(spark, scratch):
    folder = os.path.join(scratch, "tables")
    spark.createDataFrame([("x", 1)], "state string, other int").write.parquet(f"{folder}/state_codes.parquet")
    with pytest.raises(SchemaMismatch):
        read_table(spark, folder, "state_codes")


def test_store_keeps_complete_versions_only(spark, scratch):
    store = TableStore(spark, os.path.join(scratch, "store"))
    with pytest.raises(FileNotFoundError):
        store.read("t")
    store.publish("t", spark.range(3))
    store.publish("t", spark.range(5))
    assert store.read("t").count() == 5
    # a run that stopped after writing data but before logging its version
    spark.range(100).write.parquet(f"{store.table_dir('t')}/version-99999999T000000000000Z-deadbeef")
    assert store.read("t").count() == 5
    path = store.publish("t", spark.range(2).withColumn("s", F.lit("a")), partition_by=["s"])
    assert store.current_path("t") == path
    assert sorted(r["id"] for r in store.read("t").collect()) == [0, 1]


def test_partitioned_product_prunes_partitions(spark, scratch):
    store = TableStore(spark, os.path.join(scratch, "store"))
    rows = spark.createDataFrame([("Alpha", 1), ("Beta", 2), ("Beta", 3)], "state string, v int")
    store.publish("by_state", rows, partition_by=["state"])
    beta = store.read_partition("by_state", "state", "Beta")
    assert sorted(r["v"] for r in beta.collect()) == [2, 3]
    plan = beta._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(state" in plan and "Beta" in plan


def test_year_partitioned_archive_is_pruned(spark, scratch, data_dir):
    source = read_table(spark, os.path.join(data_dir, "sf0.001"), "house_precincts")
    folder = os.path.join(scratch, "archive")
    source.write.partitionBy("year").parquet(f"{folder}/house_precincts.parquet")
    archive = read_table(spark, folder, "house_precincts")
    assert archive.columns == source.columns
    chosen = archive.where("year = 2016")
    assert chosen.count() == source.where("year = 2016").count()
    plan = chosen._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(year" in plan


def test_relanded_table_is_checked_again(spark, scratch):
    path = os.path.join(scratch, "state_codes.parquet")
    spark.createDataFrame([], schemas.TABLES["state_codes"]).write.parquet(path)
    assert read_table(spark, scratch, "state_codes").count() == 0
    spark.createDataFrame([("x", 1)], "state string, other int").write.mode("overwrite").parquet(path)
    with pytest.raises(SchemaMismatch):
        read_table(spark, scratch, "state_codes")


def test_store_reads_back_an_empty_partitioned_table(spark, scratch):
    store = TableStore(spark, os.path.join(scratch, "store"))
    rows = spark.createDataFrame([], "state string, v int")
    assert store.publish_and_read("t", rows, partition_by=["state"]).count() == 0
    assert sorted(store.read("t").columns) == ["state", "v"]


def test_new_version_follows_one_from_a_clock_ahead():
    ahead = "version-29990101T000000000000Z-00000000"
    assert _new_version(ahead) > ahead
    assert _new_version(None) < ahead


def test_second_fetch_keeps_the_first(spark, scratch):
    page = os.path.join(scratch, "page.html")
    with open(page, "w") as handle:
        handle.write("<table></table>")
    urls = spark.createDataFrame([(f"file://{page}",), (f"file://{page}.missing",)], "url string")
    start = spark.sql("SELECT 7L AS page_id, 'u' AS url, timestamp_ntz'2018-01-01 00:00:00' AS fetched_at, 'x' AS html")
    store = TableStore(spark, os.path.join(scratch, "store"))
    for _ in range(2):
        assert fetch_score_pages(urls, start, store).count() == 1
    kept = [r["page_id"] for r in store.read("score_pages").collect()]
    assert len(kept) == len(set(kept)) == 3 and 7 in kept
    assert store.read("fetch_outcomes").where("error IS NOT NULL").count() == 1


def test_every_comma_file_needs_the_declared_header(spark, scratch):
    names = ["Office Category", "Jurisdiction Name", "Reporting County Name", "Name on Ballot", "Political Party", "Total Votes"]
    swapped = names[:3] + [names[4], names[3], names[5]]
    for i, header in enumerate([names, swapped]):
        with open(os.path.join(scratch, f"{i}.csv"), "w") as handle:
            handle.write(",".join(header) + "\nUS Representative,1,Adams,a,b,5\n")
    first = read_comma_file(spark, os.path.join(scratch, "0.csv"), schemas.COUNTY_RETURNS)
    assert first.count() == 1 and first.select("total_votes").first()[0] == 5
    with pytest.raises(Exception, match="(?i)header"):
        read_comma_file(spark, scratch, schemas.COUNTY_RETURNS).collect()


#: Texts made up to break a comma file that is not read with care.
ODD_TEXTS = ["a,b", 'say "hi"', "it's", "#x", "two\nlines", "cr\rhere", "both\r\nof them", " lead", "trail ", "é−", "", "NA", ";semi", None, "\\back",
             '"', "\ttab\t", '""', 'x"']


def _quoted(value):
    return "" if value is None else str(value) if isinstance(value, int) else '"' + value.replace('"', '""') + '"'


def _land(folder, name, rows, sep="\n", header="Office Category,Jurisdiction Name,Reporting County Name,Name on Ballot,Political Party,Total Votes"):
    with open(os.path.join(folder, name), "w", newline="") as f:
        f.write(sep.join([header, *(",".join(map(_quoted, row)) for row in rows), ""]))


@pytest.mark.parametrize("sep", ["\n", "\r"])
def test_comma_files_keep_every_text(spark, scratch, sep):
    rows = [(text, str(i), text, "c", "Dem", i) for i, text in enumerate(ODD_TEXTS)]
    for part in range(3):
        _land(scratch, f"{part}.csv", rows[part::3], sep)
    got = read_comma_file(spark, scratch, schemas.COUNTY_RETURNS, line_sep=None if sep == "\n" else sep, missing=None)
    assert sorted(map(tuple, got.collect()), key=lambda r: r[5]) == rows
    assert got.count() == len(rows)


@pytest.mark.parametrize("header", ["Office Category,Jurisdiction Name,Reporting County Name,Political Party,Name on Ballot,Total Votes",
                                    "Office Category,Jurisdiction Name,Reporting County Name,Name on Ballot,Political Party",
                                    "Office Category,Jurisdiction Name,Reporting County Name,Name on Ballot,Party,Total Votes"])
@pytest.mark.parametrize("bad", ["0.csv", "9.csv"])
def test_any_wrong_header_fails_the_load(spark, scratch, header, bad):
    _land(scratch, "5.csv", [("a", "1", "c", "d", "Dem", 5)] * 3)
    _land(scratch, bad, [("a", "1", "c", "d", "Dem", 5)[:header.count(",") + 1]], header=header)
    with pytest.raises(Exception, match="(?i)header"):
        read_comma_file(spark, scratch, schemas.COUNTY_RETURNS).groupBy("political_party").sum("total_votes").collect()


def test_numbers_that_are_none_fail_the_load(spark, scratch):
    _land(scratch, "0.csv", [("a", "1", "c", "d", "Dem", "12x")])
    with pytest.raises(Exception, match="12x"):
        read_comma_file(spark, scratch, schemas.COUNTY_RETURNS).collect()


def test_a_set_of_tables_has_one_commit(spark, scratch):
    store = TableStore(spark, scratch)
    one, two = spark.range(1).withColumn("run", F.lit(1)), spark.range(2).withColumn("run", F.lit(2))
    with pytest.raises(FileNotFoundError):
        store.read_together("charts")
    store.publish_together("charts", {"a": one, "b": one}, partition_by={"b": ["id"]})
    # The second run stops after its first table.
    with pytest.raises(Exception, match="stopped"):
        store.publish_together("charts", {"a": two, "b": two.withColumn("x", F.raise_error(F.lit("stopped")))})
    assert {name: [tuple(r) for r in t.select("id", "run").collect()] for name, t in store.read_together("charts").items()} == {"a": [(0, 1)], "b": [(0, 1)]}
    again = store.publish_together("charts", {"a": two, "b": two.limit(0)})
    assert again["a"].count() == store.read_together("charts")["a"].count() == 2
    assert store.read_together("charts")["b"].dtypes == two.dtypes
