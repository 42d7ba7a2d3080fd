"""The warehouse data model: table definitions and the DataFrame plans that build them."""
