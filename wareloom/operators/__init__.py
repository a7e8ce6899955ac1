"""Reusable DataFrame operators.  Each takes DataFrames plus key, order and
column arguments and returns a DataFrame; none triggers a Spark action unless
its docstring says so."""
