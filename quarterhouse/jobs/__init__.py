"""Batch jobs that write warehouse tables. Each is safe to rerun if interrupted at any point."""
