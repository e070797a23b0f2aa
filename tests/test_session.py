from linesman.session import sizing_conf


def test_sizing_follows_input_size():
    tb = 1024 ** 4
    big = sizing_conf(100 * tb)
    assert int(big["spark.sql.shuffle.partitions"]) == 819_200
    mid = sizing_conf(5 * tb)
    assert int(mid["spark.sql.shuffle.partitions"]) == 40_960
    assert int(sizing_conf(10 * 1024 ** 2)["spark.sql.shuffle.partitions"]) == 200
