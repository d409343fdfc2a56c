"""CSV exports whose files differ in their columns."""

import os

from wellmart.sources.surveys import scan_remote_survey


def test_columns_go_by_name(spark, scratch):
    # Three monthly files made up for this test: reordered, quoted and missing columns.
    files = {
        "2024 01.csv": 'response_id,Age,Gender,Industry\n1,30,Male,"Retail, food"\n2,41,NA,IT\n',
        "2024-02.csv": "Gender,response_id,Age\nFemale,3,52\n",
        "2024-03.csv": 'response_id,Age,Gender,Industry\n4,, x ,Health\n',
    }
    for name, content in files.items():
        with open(os.path.join(scratch, name), "w") as file:
            file.write(content)
    rows = scan_remote_survey(spark, scratch, fmt="csv").select("response_id", "Age", "Gender", "Industry").collect()
    assert sorted(map(tuple, rows)) == [(1, "30", "Male", "Retail, food"), (2, "41", None, "IT"), (3, "52", "Female", None), (4, None, " x ", "Health")]
