"""Raw district lines: header rule, splitting, trimming, zero fill, key order, raw file reading."""

import os
from harrow.plans.jobs import normalize_lines

# Lines of one made-up file, in order (\t is a tab).
FILE_A = [
    "State,District,Year,Crop,A,P,R,T,X",
    " Goa ,\tNorth,2001,Rice,10,25,1200,27.5,3",
    "Goa,North,2001,Rice,10,25,1200,27.5,3",
    "Goa,North,2002,Rice,,,,,4",
    "Goa,North,2003,Rice,1,2,3,4,",
    "Goa,North,2004,Rice,1,2,3,4, ",
    "Goa,North,2005,Rice,1,2,3,4,5,,",
    'Goa,"North,East",2006,Rice,1,2,3,4,5',
    "Goa,North,2007,Rice,abc,2,3,4,5",
    ",,,,,,,,5",
    "Goa North,X,2001,Rice,1,2,3,4,5",
    "State,District,Year,Crop,A,P,R,T,X",
]
EXPECTED_A = [
    ",,,,0,0,0,0,5",
    "Goa North,X,2001,Rice,1,2,3,4,5",
    "Goa,North,2001,Rice,10,25,1200,27.5,3",
    "Goa,North,2001,Rice,10,25,1200,27.5,3",
    "Goa,North,2002,Rice,0,0,0,0,4",
    "Goa,North,2004,Rice,1,2,3,4,0",
    "Goa,North,2005,Rice,1,2,3,4,5",
    "Goa,North,2007,Rice,abc,2,3,4,5",
    "State,District,Year,Crop,A,P,R,T,X",
]
# A file opening with a data row whose state contains the marker, and one with a lower-case header.
FILE_B = ["Free State,Y,2001,Rice,1,2,3,4,5", "Goa,Y,2001,Rice,1,2,3,4,5"]
FILE_C = ["state,district,year,crop,area,production,rainfall,temperature,pesticide", "Goa,Z,2001,Rice,1,2,3,4,5"]


def lines_frame(spark, files):
    rows = []
    for path, lines in files.items():
        offset = 0
        for line in lines:
            rows.append((path, offset, line))
            offset += len(line.encode("utf-8")) + 1
    return spark.createDataFrame(rows, "file_path string, byte_offset bigint, value string")


def write_files(folder, files):
    for name, lines in files.items():
        with open(os.path.join(folder, name), "w", encoding="utf-8") as fh:
            fh.write("\n".join(lines) + "\n")


def test_normalize_job_writes_sorted_text_and_refuses_existing_output(spark, workdir):
    df = lines_frame(spark, {"a.csv": FILE_A})
    out = os.path.join(workdir, "out")
    normalize_lines(df, out)
    parts = sorted(p for p in os.listdir(out) if p.startswith("part-"))
    written = [line.rstrip("\n") for p in parts for line in open(os.path.join(out, p), encoding="utf-8")]
    assert written == EXPECTED_A
    try:
        normalize_lines(df, out)
        raise AssertionError("an existing output folder must fail")
    except Exception as e:
        assert "already exists" in str(e).lower() or "PATH_ALREADY_EXISTS" in str(e)
