"""Table transformations: pure functions from DataFrames to a DataFrame.

``silver``       -- the eight cleaned tables
``marts``        -- intermediate views, the three dimensions and the order fact
``quality``      -- the data-quality rules and their report
``reports``      -- order, delivery, payment, product and review reports
``sellers``      -- seller reports and seller-to-customer geography
``customers``    -- person-level reports: RFM, cohorts, order and address history
``profiling``    -- table profiles, duplicates and approximate statistics
``models``       -- segmentation, prediction, forecasting and recommendation
``incremental``  -- batch-by-batch maintenance of the fact and the address history

The ``*_sql`` modules restate the results as SQL for DuckDB; the tests use
them as independent cross-checks.
"""
