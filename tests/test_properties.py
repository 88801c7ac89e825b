"""Properties: extraction round-trips packing, and results ignore partitioning."""

from __future__ import annotations

import zipfile

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from landfall.operators import archives as arch
from landfall.plans import jobs
from zipfixtures import make_zip

segment = st.text(alphabet=st.characters(blacklist_characters="/\x00", blacklist_categories=("Cs",)), min_size=1, max_size=6)
name = st.lists(segment, min_size=1, max_size=3).map("/".join)
member = st.tuples(name, st.binary(max_size=300))
archive = st.tuples(
    st.lists(member, min_size=0, max_size=6),
    st.sampled_from([zipfile.ZIP_STORED, zipfile.ZIP_DEFLATED, zipfile.ZIP_BZIP2, zipfile.ZIP_LZMA]),
)


@settings(max_examples=3, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(archive, min_size=1, max_size=40))
def test_extract_returns_what_was_packed(spark, packs):
    # Random archives made up for the test; all of them go through one job.
    rows = [(f"u{i}", make_zip(members, compression)) for i, (members, compression) in enumerate(packs)]
    df = spark.createDataFrame(rows, "url string, body binary")
    got = {}
    for r in arch.extract_members(df, with_content=True).collect():
        got.setdefault(r.url, []).append((r.member_index, r.member_name, bytes(r.content)))
    for i, (members, _) in enumerate(packs):
        expected = [(j, n, d) for j, (n, d) in enumerate(members)]
        assert sorted(got.get(f"u{i}", [])) == expected


def test_results_do_not_depend_on_partitioning(spark, tables_root):
    folder = f"{tables_root}/sf0.01"
    before = spark.conf.get("spark.sql.shuffle.partitions")
    results = []
    try:
        for partitions in ("1", "7"):
            spark.conf.set("spark.sql.shuffle.partitions", partitions)
            results.append(
                (
                    sorted(tuple(r) for r in jobs.latest_per_key(spark, folder).collect()),
                    sorted(tuple(r) for r in jobs.overwritten_keys(spark, folder).collect()),
                    sorted(map(repr, (tuple(r) for r in jobs.request_outcomes(spark, folder).collect()))),
                )
            )
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert results[0] == results[1]


def test_salted_expand_equals_plain_join(spark):
    from pyspark.sql import functions as F

    from landfall.operators.joins import salted_expand

    # One hot key holding most rows, a few cold keys, and a key with no partner.
    many = spark.range(0, 5000).select(
        F.col("id").alias("rid"), F.when(F.col("id") < 4000, F.lit("hot")).otherwise(F.concat(F.lit("k"), (F.col("id") % 7).cast("string"))).alias("k")
    )
    few = spark.createDataFrame([("hot", 1), ("hot", 2), ("k1", 3), ("k2", 4), ("none", 5)], "k string, v int")
    got = sorted(tuple(r) for r in salted_expand(many, few, "k", "rid", rows_per_salt=500).select("rid", "k", "v").collect())
    exp = sorted(tuple(r) for r in many.join(few, "k").select("rid", "k", "v").collect())
    assert got == exp and len(got) == 4000 * 2 + len([1 for i in range(4000, 5000) if i % 7 in (1, 2)])
