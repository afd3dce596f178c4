"""Generic table operators: slowly changing dimensions, declared schemas, keyed bucket layouts."""
