"""Dashboard data, standard business reports and ad-hoc SQL over the gold tables."""
