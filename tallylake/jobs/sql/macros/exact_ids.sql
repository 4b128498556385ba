-- DuckDB reads a JSON number with a fraction as a double, but leaves a string as it is.
regexp_replace({column}, '("id_\w+": *)(\d+\.\d+)([ ,}])', '\1"\2"\3', 'g')
