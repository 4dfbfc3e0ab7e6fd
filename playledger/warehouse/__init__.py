"""Load the star schema into catalog tables and SQL databases."""
