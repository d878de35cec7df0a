SELECT id, name,
  CASE
    WHEN name IN ('КС', 'Маркетинг', 'Финансы', 'Стратегия', 'Core', 'HR', 'БЮ Коммерческая',
                  'Модерация', 'МСФО', 'Топ-менеджмент и СД', 'math', 'Исследователи') THEN 'core'
    WHEN name IN ('B2B Marketing', 'Вторичка', 'SMB', 'Newbuilding', 'Продажи', 'Countryside') THEN 'sales'
  END AS team
FROM components
