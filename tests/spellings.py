"""Synthetic edge-case inputs for each data type. The invalid ones are intentionally malformed."""

_UUID = "a0eebc99-9c0b-4ef8-bb6d-6bb9bd380a11"

VALID_VALUES = {
    "integer": ["12", "+5", "-0", "-2147483648", "2147483647", "00000000000000000007"],
    "real": [
        "1.5",
        ".5",
        "7.",
        "1e3",
        "+2.5E-1",
        "NaN",
        "-Infinity",
        "+inf",
        "0e-60",
        "1e-45",
    ],
    "boolean": ["t", "YES", "on", "oFF", "of", "tr", "0", "1", "n", "fals"],
    "date": ["2024-02-29", "0001-01-01", "9999-12-31", "1582-10-10"],
    "time": [
        "10:00",
        "0:05",
        "23:59:59.5",
        "24:00",
        "24:00:00.000",
        "7:08:10.100200",
        "9:00:00.0",
    ],
    "timestamp": [
        "2024-01-05",
        "2024-01-05T10:00:00",
        "2024-01-05 10:00:00+02",
        "2024-12-31 24:00Z",
        "2024-03-31 2:30:01.000001-03:30",
    ],
    "uuid": [
        _UUID,
        _UUID.upper(),
        _UUID.replace("-", ""),
        "{" + _UUID + "}",
        "-".join(["aB12"] * 8),
    ],
    "wkt": [
        "point (1 2)",
        "POINT EMPTY",
        "POINT ZM EMPTY",
        "POINTM(1 2 3)",
        "POINT(1 2 3 4)",
        "\tLINESTRING ( 0 0 ,\n1. .5e1 )\n",
        "LINESTRING Z (0 0 0,1 1 1)",
        "POLYGON((0 0,4 0,4 4,0.0 -0),(1 1,2 1,2 2,1 1))",
        "POLYGON((0 0 1,4 0 1,4 4 1,0 0 2))",
        "MULTIPOINT(1 2,(3 4))",
        "MULTILINESTRING((0 0,1 1) , (2 2,3 3,4 4))",
        "MULTIPOLYGON(((0 0,4 0,4 4,0 0),(1 1,2 1,2 2,1 1) ) ,((5 5,6 5,6 6,5 5)))",
    ],
    "fee": ["12.345", "-.125", "1e2", "99999999.994", "0e50", "1e-400", "7."],
}

INVALID_VALUES = {
    "integer": ["1.0", "1e3", "2147483648", "0x1F", "-", "1 2", "９５", "7\n", "\t7"],
    "real": [
        "1,5",
        "1.5f",
        "1e39",
        "1e-50",
        ".",
        "1e",
        "-NaN",
        "0x1p3",
        "1.5\n",
        "infinit",
    ],
    "boolean": ["o", "2", "01", "truee", "yeſ", "t\n"],
    "date": [
        "2023-02-29",
        "2024",
        "2024-01-05 junk",
        "0000-01-01",
        "2024-1-5",
        "2024-13-01",
    ],
    "time": [
        "24:00:01",
        "10:61",
        "10:00:60",
        "10:00.5",
        "1:2",
        "10:00:00.1234567",
        "25:00",
    ],
    "timestamp": [
        "2024",
        "10:00:00",
        "2023-02-29 10:00",
        "2024-01-05Z",
        "2024-01-05 24:01",
    ],
    "uuid": [
        _UUID[:-1],
        _UUID[:-1] + "g",
        "{" + _UUID,
        "-" + _UUID,
        _UUID.replace("-", "--"),
    ],
    "wkt": [
        "POINT(1)",
        "POINT(1 2,3 4)",
        "POINT(1 2) x",
        "POINT(1 2))",
        "POINT((1 2))",
        "POINT(1-2)",
        "POINT Z (1 2)",
        "POINT M (1 2 3 4)",
        "POINT(1 2 3 4 5)",
        "POINT(NaN 2)",
        "LINESTRING(1 2)",
        "LINESTRING(1 2, ,3 4)",
        "LINESTRING(1 2,3 4 5)",
        "POLYGON((0 0,4 0,4 4,0 1))",
        "POLYGON((0 0,4 0,0 0))",
        "POLYGON(0 0,4 0,4 4,0 0)",
        "MULTIPOINT()",
        "MULTIPOLYGON((0 0,4 0,4 4,0 0))",
        "MULTIPOLYGON(((0 0,4 0,4 4,0 0)),((5 5,6 5,6 6,6 5)))",
        "CIRCULARSTRING(0 0,1 1,2 0)",
        "GEOMETRYCOLLECTION(POINT(1 2))",
    ],
    "fee": ["99999999.995", "1e8", "12,50", "NaN", "1e999999999"],
}
