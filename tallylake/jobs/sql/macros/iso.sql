replace(strftime({column}::TIMESTAMP, '%Y-%m-%dT%H:%M:%S.%f'), '.000000', '')
