"""Reports on the curated tables and their pending input feeds."""
