"""Domain-agnostic warehouse operators, designed to tolerate data skew where a single key holds most rows."""
