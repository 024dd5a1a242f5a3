"""Column expressions for literals, missing values, seeded sampling, impurity and UTC dates."""
