FROM (VALUES ('base', 1e-3, 7), ('high_fee', 5e-3, 7), ('very_high_fee', 1e-2, 7),
             ('hold_5', 1e-3, 5), ('hold_10', 1e-3, 10)) AS scenarios(scenario, fee, holding_days)
