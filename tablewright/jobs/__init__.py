"""Data products for a trade business that also sells subscriptions and ships device software.

Functions decorated with `@job` can be run from the command line. There are two kinds:

- Load jobs perform a single load into a persistent store and are meant to be run on a schedule.
- Report jobs take `(spark, data_dir)` and compute a result from the raw tables alone. If a report needs
  stored tables, it replays their loads in order into temporary storage.

The `.sql` file next to a report defines its expected result in DuckDB SQL for the tests.
"""
