"""A load that stops anywhere leaves the old tables readable; the next one replaces them."""

import pytest

from ledgerline import tables as tb
from ledgerline.plans import load
from ledgerline.sources.releases import new_release, publish, unused_releases

HEADER = "FORM_TYPE\tFORM_NAME"


def export(spark, day, names):
    """Made-up lines of one export file of form names."""
    texts = [HEADER, *[f"F{i}\t{name}" for i, name in enumerate(names)], "one field"]
    path = f"data/data_{day}/DATA/FORM_NAMES_CD.TSV"
    return spark.createDataFrame([(path, i, t.encode()) for i, t in enumerate(texts, 1)],
                                 "path string, line_no bigint, line binary")


def loaded(spark, out):
    names = {r.form_name for r in tb.read_table(spark, f"{out}/tables", "form_names").collect()}
    return names, {r.path[10:18] for r in tb.read_table(spark, f"{out}/tables", tb.REJECTS).collect()}


class Stopped(Exception):
    pass


@pytest.mark.parametrize("point", ["before any write", "after one write", "after two writes", "before the switch"])
def test_stopped_load_leaves_old_tables(spark, scratch, monkeypatch, point):
    out = f"{scratch}/releases/{point.replace(' ', '-')}"
    load.load_export(export(spark, "20230101", ["old", "older"]), out)
    assert loaded(spark, out) == ({"old", "older"}, {"20230101"})
    write_all, done = load.write_all, ["before any write", "after one write", "after two writes"]

    def stopped(writes):
        write_all(writes[:done.index(point)])
        raise Stopped

    def no_switch(*_):
        raise Stopped

    with monkeypatch.context() as patch:
        if point in done:
            patch.setattr(load, "write_all", stopped)
        else:
            patch.setattr(load, "publish", no_switch)
        with pytest.raises(Stopped):
            load.load_export(export(spark, "20230102", ["new"]), out)
    assert loaded(spark, out) == ({"old", "older"}, {"20230101"})
    load.load_export(export(spark, "20230102", ["new"]), out)
    assert loaded(spark, out) == ({"new"}, {"20230102"})
    audit = spark.read.parquet(f"{out}/file_imports").collect()
    assert sorted(r.pk for r in audit) == [1, 2]
    # The old release and the unfinished one, which holds files only if something was written.
    assert len(unused_releases(spark, f"{out}/tables")) == (1 if point == "before any write" else 2)


def test_tables_that_a_release_lacks_stay(spark, scratch):
    folder = f"{scratch}/releases/partly"
    for name, release in (("a", new_release(folder)), ("b", new_release(folder)), ("a", new_release(folder))):
        spark.range(3 if name == "b" else 5).write.parquet(tb.table_path(release, name))
        publish(spark, folder, release, [name])
    spark.range(7).write.parquet(tb.table_path(folder, "plain"))
    assert tb.table_names(spark, folder) == ["a", "b", "plain"]
    assert {n: t.count() for n, t in tb.read_tables(spark, folder, ["a", "b", "plain"]).items()} == {"a": 5, "b": 3, "plain": 7}
    assert len(unused_releases(spark, folder)) == 1
