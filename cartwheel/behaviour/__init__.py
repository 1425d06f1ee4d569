"""User behaviour analytics on landed events: sessions, visits, funnels and market baskets."""
