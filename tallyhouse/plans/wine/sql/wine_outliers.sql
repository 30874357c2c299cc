SELECT line_no, measure, value, side FROM (${boxed_wine_values}) WHERE side IS NOT NULL
