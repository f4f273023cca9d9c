SELECT * EXCLUDE (convention) FROM return_method_grid WHERE convention = 'next_first_last'
