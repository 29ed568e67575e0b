"""DataFrame operators: each takes DataFrames and column names and returns DataFrames or
small fitted states."""
