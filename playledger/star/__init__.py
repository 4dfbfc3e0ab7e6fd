"""Build the star schema's dimension and fact tables and maintain their history."""
