"""Values out of range stop no job.  The lines are made up for the tests."""

from conftest import lines_df

from linesmith.operators import repairs, traffic


def _flow(ts, phone, down, up):
    return "\t".join([ts, phone, "m", "ip", "1", "1", str(down), str(up), "200"])


def test_odd_times_and_byte_counts_stay_in_their_group(spark):
    huge = 2**63 - 1
    lines = [_flow("1772935000000000000", "1", 1, 2), _flow("1772935000000", "2", huge, huge), _flow("1772935000000", "3", 5, 6)]
    records = traffic.flow_records(lines_df(spark, lines))
    assert {r.phone: r.event_time is None for r in records.collect()} == {"1": True, "2": False, "3": False}
    assert {r.phone: r.total for r in traffic.traffic_per_phone(records).collect()} == {"1": 3, "2": None, "3": 11}
    assert {r.phone for r in traffic.hourly_traffic(records).collect()} == {"2", "3"}


def test_mean_days_count_tickets_without_a_brand(spark):
    def ticket(brand, bought, due):
        fields = [""] * 25
        fields[0], fields[2], fields[6], fields[8], fields[13], fields[23], fields[24] = bought, "P", due, "E", brand, "r", "维修"
        return ",".join(fields)

    lines = lines_df(spark, ["header", ticket("Lumora", "2020/1/1", "2020/1/11"), ticket("", "2020/1/1", "2020/1/21"), ticket("", "x", "2020/1/2")])
    province = repairs.repairs_by_province(lines).collect()
    assert [tuple(r) for r in province] == [("P", 3, 2, 15)]
    assert [(r.engineer, r.repairs, r.mean_days) for r in repairs.engineer_workload(lines).collect()] == [("E", 3, 15)]


def test_network_and_status_totals_past_64_bits_are_null(spark):
    # Made-up log lines: the sums of the first network and status exceed 64 bits, the others do not.
    big = str(2**63 - 1)
    rows = [["1", "133", "m:4G", "ip", "1", "1", big, big, "200"], ["1", "133", "m:5G", "ip", "1", "1", "2", "3", "404"]]
    lines = lines_df(spark, ["\t".join(row) for row in rows])
    assert {r.network: r.total for r in traffic.traffic_by_network(lines).collect()} == {"4G": None, "5G": 5}
    assert {r.status: r.total for r in traffic.status_counts(lines).collect()} == {"200": None, "404": 5}
