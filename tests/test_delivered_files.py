"""Studies run from files on disk: two paths, and a folder that keeps filling."""

import os

from pyspark.sql import functions as F

from betaframe.plans import pipeline
from betaframe.sources.delivered import delivery_path, read_deliveries
from betaframe.sources.tables import StudyTables, read_table
from betaframe.streaming.folder import refreshed_reports, start_folder_refresh
from tests.compare import assert_same_rows


def put(path, body):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "wb") as file:
        file.write(body)
    return path


def test_reports_from_files(spark, data_root, scratch):
    """The run over a table of files, over two paths and over a folder filled in two rounds agree."""
    folder = os.path.join(data_root, "odd")
    files, tables = read_table(spark, folder, "study_files"), StudyTables.read(spark, folder)
    expected = pipeline.run_from_files(files, tables, os.path.join(scratch, "table")).report
    columns, wanted = expected.columns, [tuple(r) for r in expected.collect()]
    study = min(r[0] for r in wanted)
    rows = files.collect()

    newest = {r.kind: r for r in sorted(rows, key=lambda r: r.file_id) if r.study_id == study}
    paths = [put(os.path.join(scratch, "single", f"{kind}.csv"), bytes(newest[kind].body)) for kind in ("prices", "capital")]
    (benchmark,) = [r.benchmark for r in tables.studies.collect() if r.study_id == study]
    members = sorted(tables.members.filter(F.col("study_id") == study).collect(), key=lambda r: r.ordinal)
    companies = [(m.series, m.company, m.tax_rate) for m in members]
    run = pipeline.run_single_study(spark, *paths, benchmark, companies, os.path.join(scratch, "run"))
    names = [c for c in columns if c not in ("study_id", "ordinal")]
    own = expected.filter(F.col("study_id") == study)
    assert_same_rows([tuple(r) for r in run.report.select(names).collect()], [tuple(r) for r in own.select(names).collect()], names)

    incoming, state = os.path.join(scratch, "incoming"), os.path.join(scratch, "state")
    put(os.path.join(incoming, "readme.txt"), b"not a delivery")
    # The newest file of each kind arrives first; what comes later must not replace it.
    first = [r for r in rows if r.file_id == max(o.file_id for o in rows if (o.study_id, o.kind) == (r.study_id, r.kind))]
    for arriving in (first[1:], [first[0], *(r for r in rows if r not in first)]):
        for r in arriving:
            put(os.path.join(incoming, delivery_path(r.study_id, r.kind, r.file_id)), bytes(r.body))
        start_folder_refresh(spark, incoming, tables.studies, tables.members, state).awaitTermination()
    assert_same_rows([tuple(r) for r in refreshed_reports(spark, state).collect()], wanted, columns)
    assert read_deliveries(spark, incoming).count() == len(rows)
