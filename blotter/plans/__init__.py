"""Jobs over a data folder, and reference SQL that states what they return."""
