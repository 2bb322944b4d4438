"""voltaframe: building energy-usage analytics on Spark DataFrames.

The package cleans extracts of yearly electricity (kWh) and gas (therms) use per
census block and building type, and answers three questions under two cleaning
profiles: mean use per community area, mean use per ten-year building-age bin,
and totals (with population) per building type. It also turns archived result
files into chart-ready tables and keeps results current from streams.

Every operator is a function from DataFrame to DataFrame (or Column to Column);
none creates a session or collects its input.
"""

__version__ = "0.1.0"
