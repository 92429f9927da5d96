"""Delivered CSV files: quoted line breaks over many blocks, loose headers, bad lines."""

import csv
import random
from pathlib import Path

import pytest
from pyspark.sql import types as T

from biomecast.sources.delivered_csv import ends_inside, read_delivered
from biomecast.sources.tables import SchemaMismatch

DECLARED = T.StructType([T.StructField("id_sample", T.LongType()), T.StructField("pnv", T.StringType()), T.StructField("mi", T.DoubleType())])


def test_quotes_count_only_at_the_ends_of_fields():
    assert not ends_inside('a,b"c,d', False) and not ends_inside('"a ""b"" c",d', False)
    assert ends_inside('a,"b', False) and ends_inside('b', True) and not ends_inside('b",c', True)
    assert ends_inside('b","c', True) and ends_inside('a,"b""', False)


@pytest.mark.parametrize("block_bytes", [300, 1 << 27])
def test_rows_survive_any_cut(spark, out_dir, block_bytes):
    """Made-up labels with commas, quotes and line breaks, some longer than a block."""
    rng = random.Random(9)
    labels = ['a, "b"\nc', "", " blank ", "Ünï", '"\n"\n"', "x\n" * 400, "plain", "a\r\nb", '",\n,"']
    rows = [(i, rng.choice(labels), rng.choice([None, i / 7])) for i in range(300)]
    with open(f"{out_dir}/one.csv", "w", newline="") as f:
        out = csv.writer(f, lineterminator="\r\n")
        out.writerow(["Pnv", "MI", "extra", "Id.Sample"])
        for i, label, mi in rows:
            f.write(f'"{label.replace(chr(34), 2 * chr(34))}",{"NA" if mi is None else mi},?,{i}\r\n')
        f.write('NA,1,?,1000\n\nshort,1,?\nlong,1,?,7,8\nnumber,1x,?,9\nstray"quote,2.5,?,1001\n"never closed,1,?,5\n')
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", block_bytes)
    try:
        assert (spark.read.text(f"{out_dir}/one.csv").rdd.getNumPartitions() > 8) == (block_bytes == 300)
        good, bad = read_delivered(spark, f"{out_dir}/one.csv", DECLARED)
        assert good.columns == ["id_sample", "pnv", "mi"]
        assert sorted(map(tuple, good.collect())) == rows + [(1000, None, 1.0), (1001, 'stray"quote', 2.5)]
        assert sorted(r.text.strip() for r in bad.collect()) == ['"never closed,1,?,5', "long,1,?,7,8", "number,1x,?,9", "short,1,?"]
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)


def test_headers_are_checked(spark, out_dir):
    Path(out_dir, "bad.csv").write_text("Id Sample,PNV\n1,a\n")
    with pytest.raises(SchemaMismatch, match="missing columns \\['mi'\\]"):
        read_delivered(spark, f"{out_dir}/bad.csv", DECLARED)
