"""A small packet log built for the tests, with expected values worked out by hand.

The addresses come from the ranges reserved for documentation; the log is made up for the
tests. The monitored host is 192.0.2.1.
"""

HOST = "192.0.2.1"

# bucket | src_ip | dst_ip | src_port | dst_port | tcp_flag | bytes
LOG = """\
10:00:00|198.51.100.1|192.0.2.1|40001|80|S|60
10:00:00|192.0.2.1|198.51.100.1|80|40001|SA|60
10:00:00|198.51.100.2|192.0.2.1|40002|443|PA|540
10:00:00|192.0.2.1|198.51.100.2|443|40002|PA|1500
10:00:01|198.51.100.1|192.0.2.1|40001|80|A|52
10:00:02|192.0.2.1|198.51.100.1|80|40001|PA|99
10:00:02|192.0.2.1|198.51.100.2|80|40001|PA|100
10:00:02|192.0.2.1|198.51.100.3|80|40002|PA|150
10:00:02|192.0.2.1|198.51.100.4|80|40002|PA|199
10:00:03|203.0.113.9|192.0.2.1|55555|21|S|60
10:00:03|203.0.113.9|192.0.2.1|55555|22|S|60
10:00:03|203.0.113.9|192.0.2.1|55556|23|S|60
10:00:03|203.0.113.9|192.0.2.1|55556|25|S|60
10:00:04|203.0.113.1|192.0.2.1|50001|80|S|60
10:00:04|203.0.113.2|192.0.2.1|50002|80|S|60
10:00:04|203.0.113.3|192.0.2.1|50003|80|S|60
10:00:04|203.0.113.4|192.0.2.1|50004|80|S|60
10:00:05|203.0.113.7|192.0.2.1|50007|80|PA|1500
10:00:05|203.0.113.7|192.0.2.1|50007|80|PA|1500
10:00:05|203.0.113.7|192.0.2.1|50007|80|PA|1500
10:00:07|198.51.100.1|198.51.100.2|40001|53|A|80
10:00:07|198.51.100.3|192.0.2.1||||84
10:00:07|198.51.100.1|192.0.2.1|40001|80|PA|300
10:00:08|198.51.100.1|192.0.2.1|40001|80|FA|52"""

COLUMNS = "bucket string, src_ip string, dst_ip string, src_port string, dst_port string, tcp_flag string, bytes bigint, seq bigint"


def rows():
    out = []
    for i, line in enumerate(LOG.splitlines(), start=1):
        f = line.split("|")
        out.append((f[0], f[1], f[2], f[3], f[4], f[5], int(f[6]), i))
    return out


# bucket: bytes, packets, out_size, in_size, in_src_ip, in_src_port, in_dst_port,
#         out_dst_port, out_dst_ip, out_src_port (last bucket already dropped)
PROFILE = {
    "10:00:00": (2160, 4, 0.693147, 0.693147, 0.693147, 0.693147, 0.693147, 0.693147, 0.693147, 0.693147),
    "10:00:01": (52, 1, 0, 0, 0, 0, 0, 0, 0, 0),
    "10:00:02": (548, 4, 0.562335, 0, 0, 0, 0, 0.693147, 1.386294, 0),
    "10:00:03": (240, 4, 0, 0, 0, 0.693147, 1.386294, 0, 0, 0),
    "10:00:04": (240, 4, 0, 0, 1.386294, 1.386294, 0, 0, 0, 0),
    "10:00:05": (4500, 3, 0, 0, 0, 0, 0, 0, 0, 0),
    "10:00:07": (464, 3, 0, 0.636514, 0.636514, 0.636514, 1.098612, 0, 0, 0),
}

# component: eigenvalue, then loadings of out_size, in_size, in_src_ip, in_src_port, in_dst_port
LOADINGS = {
    1: (0.573014, -0.025394, 0.212473, 0.614623, 0.657898, 0.378972),
    2: (0.369288, -0.005397, 0.189458, -0.436931, -0.152079, 0.866048),
}

# rank: bucket, pca_d1, pca_d2, score
SCORES = [
    ("10:00:04", 1.764088, -0.816541, 1.943899),
    ("10:00:07", 1.361563, 0.697131, 1.529655),
    ("10:00:03", 0.981387, 1.095185, 1.470561),
    ("10:00:00", 1.274401, 0.319610, 1.313867),
    ("10:00:02", -0.014280, -0.003035, 0.014599),
    ("10:00:05", 0.0, 0.0, 0.0),
    ("10:00:01", 0.0, 0.0, 0.0),
]
