"""Data quality reports. They surface issues without filtering rows or failing the pipeline."""
