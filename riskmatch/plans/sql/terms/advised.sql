-- The requests that get advice, with the event that earned it.
SELECT e.id, e.seq, e.sent_at, e.client_id, s.income_investment, s.accumulation_investment,
       s.financial_status, s.score
FROM advising_events e JOIN scored s USING (id)
