"""wellmart: a Spark-native workforce wellbeing survey mart.

Reads raw survey exports, checks their quality, recodes free-form answers into
standard categories and scores, builds a star schema with a composite wellbeing
index, publishes it to files or a JDBC database, and answers KPI and cohort
questions by work mode, industry, gender, age, hours and access to support.

Sub-packages:

* ``functions``  column expressions (cleaning, parsing, recoding rules, exact rounding)
* ``sources``    survey readers, table loading, sinks and catalog views
* ``operators``  table-level jobs: conformed recode, dimensions, key lookups,
                 fact assembly, star join, quality checks and audits
* ``plans``      the named queries and the full refresh job
* ``streaming``  incremental recode and monthly KPIs over arriving exports
"""

__version__ = "0.1.0"
