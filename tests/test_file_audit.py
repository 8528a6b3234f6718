from datetime import date

from incident_grid.plans.file_audit import file_audit, unreadable_names
from incident_grid.sources.tables import INCIDENTS


def incidents(spark, rows):
    """Incident rows made up for the test from (incident_id, month, lon, lat, source_file)."""
    empty = dict.fromkeys(INCIDENTS.names)
    return spark.createDataFrame([tuple((empty | dict(zip(("incident_id", "month", "lon", "lat", "source_file"), row)))
                                        .values()) for row in rows], INCIDENTS)


def test_audit_by_hand(spark):
    first, third = "2021-01/2021-01-north-street.csv", "2021-03/2021-03-north-street.csv"
    south = "2021-02/2021-02-south-side-street.csv"
    rows = incidents(spark, [
        ("a", "2021-01", 0.1, 53.0, first), ("a", "2021-01", 0.1, 53.0, first), ("b", "2021-01", 0.1, 53.0, first),
        ("a", "2020-12", 0.1, 53.0, south), ("c", "bad", 0.1, 53.0, south), ("c", "bad", 0.1, 53.0, south),
        ("b", "2021-03", None, 53.0, third), (None, "2021-02", None, None, third),
        ("d", "2021-03", None, None, "march.csv"), ("d", "2021-03", None, None, "2021-13/2021-13-north-street.csv")])
    found = file_audit(rows).collect()
    assert sorted(tuple(r) for r in found) == [
        ("north", date(2021, 1, 1), 3, 1, 0, 0, 0, False), ("north", date(2021, 2, 1), 0, 0, 0, 0, 0, True),
        ("north", date(2021, 3, 1), 2, 0, 1, 1, 1, False), ("south-side", date(2021, 1, 1), 0, 0, 0, 0, 0, True),
        ("south-side", date(2021, 2, 1), 3, 1, 1, 1, 1, False), ("south-side", date(2021, 3, 1), 0, 0, 0, 0, 0, True)]
    assert {(r.source_file, r.rows) for r in unreadable_names(rows).collect()} == {
        ("march.csv", 1), ("2021-13/2021-13-north-street.csv", 1)}


def test_no_readable_file(spark):
    assert file_audit(incidents(spark, [])).count() == 0
