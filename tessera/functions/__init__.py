"""Column functions: text cleaning, missing-value rules, cost tiers and
report formatting. Each returns a Spark ``Column`` built from built-in
expressions, so it runs inside whole-stage code generation."""
